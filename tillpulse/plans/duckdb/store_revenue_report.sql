SELECT s.region_name, s.country,
       CAST(date_trunc('month', CAST(timezone(s.timezone, r.opened_at) AS DATE)) AS DATE) AS month,
       count(*) AS line_count, count(DISTINCT r.receipt_id) AS receipt_count,
       CAST(sum((l.qty * l.unit_price - coalesce(l.discount, 0))) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT * FROM receipt_lines) l JOIN (SELECT DISTINCT * FROM receipts) r ON l.receipt_id = r.receipt_id JOIN stores s ON r.store_id = s.store_id
WHERE r.status <> 'VOID'
GROUP BY 1, 2, 3
