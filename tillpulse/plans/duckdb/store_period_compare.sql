WITH m AS (SELECT r.store_id, CAST(date_trunc('month', CAST(timezone(s.timezone, r.opened_at) AS DATE)) AS DATE) AS month, sum(r.total_amount) AS rev
           FROM (SELECT DISTINCT * FROM receipts) r JOIN stores s ON r.store_id = s.store_id WHERE r.status <> 'VOID' GROUP BY 1, 2)
SELECT a.store_id, a.month, CAST(a.rev AS DOUBLE) AS revenue,
       CAST(sum(a.rev) OVER (PARTITION BY a.store_id, year(a.month) ORDER BY a.month) AS DOUBLE) AS ytd,
       CAST(p.rev AS DOUBLE) AS prev_revenue,
       CASE WHEN p.rev <> 0 THEN 100 * (CAST(a.rev AS DOUBLE) - CAST(p.rev AS DOUBLE)) / CAST(p.rev AS DOUBLE) END AS mom_pct
FROM m a LEFT JOIN m p ON p.store_id = a.store_id AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = a.month
