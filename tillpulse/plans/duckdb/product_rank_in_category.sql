WITH rev AS (SELECT product_id, sum(qty * unit_price - coalesce(discount, 0)) AS rev FROM (SELECT l.*, r.store_id, r.status FROM (SELECT DISTINCT * FROM receipt_lines) l JOIN (SELECT DISTINCT * FROM receipts) r ON l.receipt_id = r.receipt_id)
             WHERE status <> 'VOID' AND product_id IS NOT NULL GROUP BY 1),
p AS (SELECT p.product_id, p.category_id, coalesce(CAST(r.rev AS DOUBLE), 0.0) AS revenue FROM products p LEFT JOIN rev r ON p.product_id = r.product_id)
SELECT product_id, category_id, revenue,
       CAST(rank() OVER (PARTITION BY category_id ORDER BY revenue DESC) AS INTEGER) AS rnk,
       CAST(dense_rank() OVER (PARTITION BY category_id ORDER BY revenue DESC) AS INTEGER) AS dense_rnk,
       CAST(row_number() OVER (PARTITION BY category_id ORDER BY revenue DESC, product_id) AS INTEGER) AS row_no
FROM p
