WITH r AS (SELECT DISTINCT * FROM receipts WHERE status <> 'VOID' AND member_id IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE) AS month),
s AS (
  SELECT month, member_id, CAST(month + INTERVAL 1 MONTH AS DATE) - CAST(max(opened_at) AS DATE) AS recency_days,
         count(*) AS frequency, CAST(sum(total_amount) AS DOUBLE) AS monetary
  FROM months JOIN r ON r.opened_at < month + INTERVAL 1 MONTH GROUP BY month, member_id),
scored AS (
  SELECT *, ntile(5) OVER (PARTITION BY month ORDER BY recency_days DESC, member_id) AS r_score,
         ntile(5) OVER (PARTITION BY month ORDER BY frequency, member_id) AS f_score,
         ntile(5) OVER (PARTITION BY month ORDER BY monetary, member_id) AS m_score FROM s)
SELECT a.*, concat(a.r_score, a.f_score, a.m_score) AS segment,
       CASE WHEN b.member_id IS NOT NULL THEN concat(b.r_score, b.f_score, b.m_score) END AS prev_segment
FROM scored a LEFT JOIN scored b ON b.member_id = a.member_id AND b.month + INTERVAL 1 MONTH = a.month
