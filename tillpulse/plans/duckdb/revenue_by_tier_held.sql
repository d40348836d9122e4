WITH r AS (SELECT DISTINCT * FROM receipts WHERE status <> 'VOID' AND member_id IS NOT NULL),
held AS (
  SELECT r.receipt_id, r.member_id, r.opened_at, r.total_amount,
         arg_max(CASE WHEN u.op = 'D' THEN 'left' ELSE coalesce(u.tier, 'unknown') END, u.change_seq) AS tier_then
  FROM r LEFT JOIN member_updates u ON u.member_id = r.member_id AND u.changed_at <= r.opened_at
  GROUP BY ALL)
SELECT CAST(date_trunc('month', h.opened_at) AS DATE) AS month, coalesce(h.tier_then, m.tier, 'unknown') AS tier,
       count(*) AS receipts, count(DISTINCT h.member_id) AS members, CAST(sum(h.total_amount) AS DOUBLE) AS revenue
FROM held h LEFT JOIN members m ON m.member_id = h.member_id
GROUP BY ALL
