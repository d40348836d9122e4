WITH s AS (SELECT r.member_id, m.tier, CAST(sum(r.total_amount) AS DOUBLE) AS spend FROM (SELECT * FROM (SELECT DISTINCT * FROM receipts) WHERE status <> 'VOID' AND member_id IS NOT NULL) r JOIN members m ON r.member_id = m.member_id GROUP BY 1, 2)
SELECT member_id, tier, spend,
       CAST(ntile(10) OVER (PARTITION BY tier ORDER BY spend DESC, member_id) AS INTEGER) AS decile,
       percent_rank() OVER (PARTITION BY tier ORDER BY spend DESC) AS pct_rank,
       cume_dist() OVER (PARTITION BY tier ORDER BY spend DESC) AS cume
FROM s
