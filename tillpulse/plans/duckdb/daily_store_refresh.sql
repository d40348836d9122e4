SELECT r.store_id, CAST(timezone(s.timezone, r.opened_at) AS DATE) AS business_date, count(DISTINCT r.receipt_id) AS receipts,
       CAST(sum(r.total_amount) AS DOUBLE) AS total, CAST(min(r.total_amount) AS DOUBLE) AS min_total,
       CAST(max(r.total_amount) AS DOUBLE) AS max_total, max(r.ingested_at) AS last_ingested_at
FROM (SELECT DISTINCT * FROM receipts) r JOIN stores s ON r.store_id = s.store_id WHERE r.status <> 'VOID' GROUP BY 1, 2
