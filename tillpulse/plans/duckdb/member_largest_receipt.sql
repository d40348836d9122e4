SELECT member_id, receipt_id, total_amount FROM (SELECT * FROM (SELECT DISTINCT * FROM receipts) WHERE status <> 'VOID' AND member_id IS NOT NULL) r
WHERE total_amount = (SELECT max(total_amount) FROM (SELECT * FROM (SELECT DISTINCT * FROM receipts) WHERE status <> 'VOID' AND member_id IS NOT NULL) x WHERE x.member_id = r.member_id)
