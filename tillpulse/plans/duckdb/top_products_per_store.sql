WITH s AS (SELECT store_id, product_id, CAST(sum(qty) AS DOUBLE) AS qty_sold FROM (SELECT l.*, r.store_id, r.status FROM (SELECT DISTINCT * FROM receipt_lines) l JOIN (SELECT DISTINCT * FROM receipts) r ON l.receipt_id = r.receipt_id)
           WHERE status = 'COMPLETED' AND product_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, rank() OVER (PARTITION BY store_id ORDER BY qty_sold DESC) AS rnk FROM s)
SELECT store_id, product_id, qty_sold, CAST(rnk AS INTEGER) AS rnk FROM k WHERE rnk <= 3
