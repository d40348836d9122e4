WITH e AS (SELECT member_id FROM member_updates WHERE member_id IS NOT NULL GROUP BY 1 HAVING arg_max(op, change_seq) = 'D'),
m AS (SELECT member_id IN (FROM e) AS gone, referrer_id IN (FROM e) AS named FROM members),
u AS (SELECT member_id IN (FROM e) AS gone FROM member_updates),
r AS (SELECT member_id IN (FROM e) AS named FROM receipts)
SELECT 'members' AS table_name, count(*) AS rows_before, count(*) FILTER (gone) AS rows_deleted,
       count(*) FILTER (named AND gone IS NOT TRUE) AS ids_cleared, count(*) FILTER (gone IS NOT TRUE) AS rows_after FROM m
UNION ALL SELECT 'member_updates', count(*), count(*) FILTER (gone), 0, count(*) FILTER (gone IS NOT TRUE) FROM u
UNION ALL SELECT 'receipts', count(*), 0, count(*) FILTER (named), count(*) FROM r
