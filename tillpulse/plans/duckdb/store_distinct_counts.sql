WITH r AS (SELECT * FROM (SELECT DISTINCT * FROM receipts) WHERE status <> 'VOID')
SELECT r.store_id, count(DISTINCT r.member_id) AS members,
       (SELECT count(DISTINCT l.product_id) FROM (SELECT DISTINCT * FROM receipt_lines) l JOIN r r2 ON l.receipt_id = r2.receipt_id WHERE r2.store_id = r.store_id) AS products,
       count(DISTINCT r.pos_no) AS tills
FROM r GROUP BY r.store_id
