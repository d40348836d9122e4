WITH g AS (SELECT *, CASE WHEN lag(opened_at) OVER w IS NULL OR opened_at - lag(opened_at) OVER w > INTERVAL 2 HOUR THEN 1 ELSE 0 END AS s
           FROM (SELECT * FROM (SELECT DISTINCT * FROM receipts) WHERE status <> 'VOID' AND member_id IS NOT NULL) WINDOW w AS (PARTITION BY member_id ORDER BY opened_at, receipt_id)),
t AS (SELECT *, sum(s) OVER (PARTITION BY member_id ORDER BY opened_at, receipt_id ROWS UNBOUNDED PRECEDING) AS trip_no FROM g)
SELECT member_id, CAST(trip_no AS INTEGER) AS trip_no, min(opened_at) AS started_at, max(opened_at) AS ended_at,
       count(*) AS receipts, count(DISTINCT store_id) AS stores
FROM t GROUP BY 1, 2
