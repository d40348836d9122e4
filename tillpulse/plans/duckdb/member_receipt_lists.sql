SELECT member_id, list(receipt_id ORDER BY opened_at, receipt_id) AS receipt_ids, count(*) AS n, min(opened_at) AS first_at, max(opened_at) AS last_at
FROM (SELECT * FROM (SELECT DISTINCT * FROM receipts) WHERE status <> 'VOID' AND member_id IS NOT NULL) GROUP BY 1
