WITH v AS (SELECT p.category_id, coalesce(p.brand, '(none)') AS brand, sum(x.qty * x.unit_price - coalesce(x.discount, 0)) AS rev
           FROM (SELECT l.*, r.store_id, r.status FROM (SELECT DISTINCT * FROM receipt_lines) l JOIN (SELECT DISTINCT * FROM receipts) r ON l.receipt_id = r.receipt_id) x JOIN products p ON x.product_id = p.product_id WHERE x.status <> 'VOID' GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY rev DESC, brand) AS rn FROM v),
g AS (SELECT category_id, CASE WHEN rn <= 3 THEN brand ELSE 'other' END AS brand, CASE WHEN rn <= 3 THEN rn ELSE 4 END AS rnk, sum(rev) AS rev
      FROM k GROUP BY 1, 2, 3)
SELECT category_id, brand, CAST(rnk AS INTEGER) AS rnk, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN sum(rev) OVER (PARTITION BY category_id) <> 0 THEN CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY category_id) AS DOUBLE) END AS share
FROM g
