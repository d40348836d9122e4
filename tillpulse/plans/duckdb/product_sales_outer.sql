WITH s AS (SELECT product_id, count(*) AS lines, sum(qty) AS qty FROM (SELECT DISTINCT * FROM receipt_lines) GROUP BY 1)
SELECT coalesce(p.product_id, s.product_id) AS product_id, p.product_name, coalesce(s.lines, 0) AS lines,
       coalesce(CAST(s.qty AS DOUBLE), 0.0) AS qty_sold
FROM products p FULL OUTER JOIN s ON p.product_id = s.product_id
