SELECT s.region_name, r.store_id, CAST(grouping(s.region_name) + grouping(r.store_id) AS INTEGER) AS level,
       count(DISTINCT r.receipt_id) AS receipts, CAST(sum(r.total_amount) AS DOUBLE) AS total
FROM (SELECT DISTINCT * FROM receipts) r JOIN stores s ON r.store_id = s.store_id
WHERE r.status <> 'VOID'
GROUP BY ROLLUP (s.region_name, r.store_id)
