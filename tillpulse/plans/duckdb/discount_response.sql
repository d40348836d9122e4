WITH x AS (SELECT p.category_id, CAST(coalesce(l.discount, 0) / (l.qty * l.unit_price) AS DOUBLE) AS x, CAST(l.qty AS DOUBLE) AS y
           FROM (SELECT l.*, r.store_id, r.status FROM (SELECT DISTINCT * FROM receipt_lines) l JOIN (SELECT DISTINCT * FROM receipts) r ON l.receipt_id = r.receipt_id) l JOIN products p ON l.product_id = p.product_id
           WHERE l.status = 'COMPLETED' AND l.qty > 0 AND l.unit_price <> 0)
SELECT category_id, count(*) AS n,
       CASE WHEN isfinite(corr(y, x)) THEN corr(y, x) END AS corr,
       CASE WHEN isfinite(regr_slope(y, x)) THEN regr_slope(y, x) END AS slope,
       CASE WHEN isfinite(regr_intercept(y, x)) THEN regr_intercept(y, x) END AS intercept,
       stddev_samp(y) AS sd_qty
FROM x GROUP BY 1
