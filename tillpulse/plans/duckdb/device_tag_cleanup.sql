WITH c AS (SELECT device_id, tags,
  CASE WHEN tags IS NOT NULL THEN list_sort(list_distinct(list_filter(list_transform(tags, lambda t: lower(trim(t))), lambda t: t IS NOT NULL AND t <> ''))) END AS tags_clean
  FROM devices)
SELECT device_id, coalesce(tags_clean, CASE WHEN tags IS NOT NULL THEN [] END) AS tags_clean,
       CASE WHEN tags IS NOT NULL THEN CAST(len(tags_clean) AS INTEGER) END AS n_tags,
       CASE WHEN tags IS NOT NULL THEN coalesce(len(list_filter(tags_clean, lambda t: starts_with(t, 'zone:'))) > 0, false) END AS has_zone
FROM c
