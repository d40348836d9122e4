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
SELECT coalesce(b.member_id, a.member_id) AS member_id,
       CASE WHEN b.member_id IS NULL THEN 'added' WHEN a.member_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN b.member_id IS NULL OR a.member_id IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([
         CASE WHEN b.tier IS DISTINCT FROM a.tier THEN 'tier' END, CASE WHEN b.email IS DISTINCT FROM a.email THEN 'email' END,
         CASE WHEN b.phone IS DISTINCT FROM a.phone THEN 'phone' END,
         CASE WHEN b.home_store_id IS DISTINCT FROM a.home_store_id THEN 'home_store_id' END], lambda x: x IS NOT NULL) END AS changed_cols
FROM members b FULL OUTER JOIN merged a ON b.member_id = a.member_id
WHERE b.member_id IS NULL OR a.member_id IS NULL OR b.tier IS DISTINCT FROM a.tier OR b.email IS DISTINCT FROM a.email
   OR b.phone IS DISTINCT FROM a.phone OR b.home_store_id IS DISTINCT FROM a.home_store_id
