SELECT member_id, tier, home_store_id FROM members m WHERE EXISTS (SELECT 1 FROM receipts r WHERE r.member_id = m.member_id AND r.status <> 'VOID')
