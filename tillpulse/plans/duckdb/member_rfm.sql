WITH s AS (SELECT member_id, CAST(DATE '2025-07-01' - CAST(max(opened_at) AS DATE) AS INTEGER) AS recency_days,
                  count(*) AS frequency, CAST(sum(total_amount) AS DOUBLE) AS monetary FROM (SELECT * FROM (SELECT DISTINCT * FROM receipts) WHERE status <> 'VOID' AND member_id IS NOT NULL) GROUP BY 1),
t AS (SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, member_id) AS INTEGER) AS r_score,
                CAST(ntile(5) OVER (ORDER BY frequency, member_id) AS INTEGER) AS f_score,
                CAST(ntile(5) OVER (ORDER BY monetary, member_id) AS INTEGER) AS m_score FROM s)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment FROM t
