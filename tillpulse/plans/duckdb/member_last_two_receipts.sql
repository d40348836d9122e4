WITH k AS (SELECT member_id, receipt_id, opened_at, total_amount,
                  row_number() OVER (PARTITION BY member_id ORDER BY opened_at DESC, receipt_id DESC) AS recency FROM (SELECT * FROM (SELECT DISTINCT * FROM receipts) WHERE status <> 'VOID' AND member_id IS NOT NULL))
SELECT m.member_id, CAST(k.recency AS INTEGER) AS recency, k.receipt_id, k.opened_at, k.total_amount
FROM members m LEFT JOIN (SELECT * FROM k WHERE recency <= 2) k ON m.member_id = k.member_id
