WITH ev AS (
  SELECT member_id, -1 AS ord, 'S' AS op, tier, home_store_id, joined_at AS ts FROM members
  UNION ALL SELECT member_id, change_seq, op, tier, home_store_id, changed_at FROM (SELECT DISTINCT * FROM member_updates)),
m AS (SELECT *, op <> 'D' AND (lag(op) OVER w IS NULL OR lag(op) OVER w = 'D'
                 OR lag(tier) OVER w IS DISTINCT FROM tier OR lag(home_store_id) OVER w IS DISTINCT FROM home_store_id) AS opens
      FROM ev WINDOW w AS (PARTITION BY member_id ORDER BY ord)),
b AS (SELECT *, lead(ts) OVER (PARTITION BY member_id ORDER BY ord) AS valid_to FROM m WHERE opens OR op = 'D')
SELECT member_id, tier, home_store_id, ts AS valid_from, valid_to, valid_to IS NULL AS is_current FROM b WHERE opens
