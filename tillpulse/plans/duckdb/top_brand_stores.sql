WITH v AS (SELECT x.store_id, p.brand, x.qty * x.unit_price - coalesce(x.discount, 0) AS value
           FROM (SELECT l.*, r.store_id, r.status FROM (SELECT DISTINCT * FROM receipt_lines) l JOIN (SELECT DISTINCT * FROM receipts) r ON l.receipt_id = r.receipt_id) x JOIN products p ON x.product_id = p.product_id WHERE x.status <> 'VOID' AND p.brand IS NOT NULL),
b AS (SELECT brand, row_number() OVER (ORDER BY sum(value) DESC, brand) AS brand_rank FROM v GROUP BY brand),
s AS (SELECT v.brand, b.brand_rank, v.store_id, sum(v.value) AS rev FROM v JOIN b ON v.brand = b.brand WHERE b.brand_rank <= 5 GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY brand ORDER BY rev DESC, store_id) AS store_rank FROM s)
SELECT brand, CAST(brand_rank AS INTEGER) AS brand_rank, store_id, CAST(store_rank AS INTEGER) AS store_rank, CAST(rev AS DOUBLE) AS revenue
FROM k WHERE store_rank <= 3
