SELECT member_id, tier FROM members m WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE r.member_id = m.member_id AND r.status = 'REFUND')
