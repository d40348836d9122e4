WITH RECURSIVE ok AS (
  SELECT m.member_id, CASE WHEN p.member_id IS NOT NULL THEN m.referrer_id END AS parent
  FROM members m LEFT JOIN members p ON m.referrer_id = p.member_id),
walk(member_id, cur, depth) AS (
  SELECT member_id, member_id, 0 FROM ok
  UNION ALL
  SELECT w.member_id, o.parent, w.depth + 1 FROM walk w JOIN ok o ON o.member_id = w.cur WHERE o.parent IS NOT NULL),
last AS (SELECT member_id, arg_max(cur, depth) AS root_id, max(depth) AS depth FROM walk GROUP BY 1),
d AS (SELECT referrer_id, count(*) AS n FROM members WHERE referrer_id IS NOT NULL GROUP BY 1)
SELECT l.member_id, l.root_id, CAST(l.depth AS INTEGER) AS depth, coalesce(d.n, 0) AS direct_referrals
FROM last l LEFT JOIN d ON d.referrer_id = l.member_id
