SELECT member_id, tier, home_store_id FROM members WHERE left(md5(CAST(member_id AS VARCHAR)), 1) = '0'
