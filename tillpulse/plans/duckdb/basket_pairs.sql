WITH items AS (SELECT DISTINCT receipt_id, product_id FROM (SELECT l.*, r.store_id, r.status FROM (SELECT DISTINCT * FROM receipt_lines) l JOIN (SELECT DISTINCT * FROM receipts) r ON l.receipt_id = r.receipt_id) WHERE status = 'COMPLETED' AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT receipt_id) AS b FROM items),
h AS (SELECT product_id, count(*) AS h FROM items GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
          FROM items a JOIN items b ON a.receipt_id = b.receipt_id AND a.product_id < b.product_id GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT product_a, product_b, baskets, baskets / n.b AS support, baskets / ha.h AS confidence,
       (baskets / n.b) / ((ha.h / n.b) * (hb.h / n.b)) AS lift
FROM pairs, n, h ha, h hb WHERE ha.product_id = product_a AND hb.product_id = product_b
