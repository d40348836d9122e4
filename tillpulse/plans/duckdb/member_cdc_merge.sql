WITH win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY change_seq DESC) AS rn
                 FROM (SELECT DISTINCT * FROM member_updates)) WHERE rn = 1),
merged AS (
  SELECT coalesce(m.member_id, w.member_id) AS member_id, m.card_no, m.full_name,
         CASE WHEN w.member_id IS NOT NULL THEN w.tier ELSE m.tier END AS tier,
         CASE WHEN w.member_id IS NOT NULL THEN w.email ELSE m.email END AS email,
         CASE WHEN w.member_id IS NOT NULL THEN w.phone ELSE m.phone END AS phone,
         CASE WHEN w.member_id IS NOT NULL THEN w.city END AS city,
         CASE WHEN w.member_id IS NOT NULL THEN w.home_store_id ELSE m.home_store_id END AS home_store_id,
         m.joined_at, w.change_seq AS last_change_seq
  FROM members m FULL OUTER JOIN win w ON m.member_id = w.member_id
  WHERE w.member_id IS NULL OR w.op <> 'D')
SELECT * FROM merged
