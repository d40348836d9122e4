SELECT member_id, receipt_id, opened_at, CAST(total_amount AS DOUBLE) AS total_amount,
       CAST(sum(total_amount) OVER (PARTITION BY member_id ORDER BY opened_at, receipt_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total,
       CAST(avg(total_amount) OVER (PARTITION BY member_id ORDER BY opened_at, receipt_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS moving_avg_3
FROM (SELECT * FROM (SELECT DISTINCT * FROM receipts) WHERE status <> 'VOID' AND member_id IS NOT NULL)
