WITH r AS (
  SELECT r.*, CAST(timezone(s.timezone, r.opened_at) AS DATE) AS business_date, CAST(r.ingested_at AS DATE) AS load_date
  FROM (SELECT DISTINCT * FROM receipts) r JOIN stores s ON r.store_id = s.store_id WHERE r.status <> 'VOID')
SELECT store_id, business_date, count(*) AS late_receipts, CAST(sum(total_amount) AS DOUBLE) AS late_total,
       min(load_date) AS first_late_load, max(load_date) AS last_late_load
FROM r WHERE load_date > business_date + INTERVAL 1 DAY
GROUP BY 1, 2
