SELECT r.receipt_id, r.store_id, r.opened_at, r.member_id, m.tier, m.full_name FROM (SELECT DISTINCT * FROM receipts) r JOIN members m ON r.member_id = m.member_id
