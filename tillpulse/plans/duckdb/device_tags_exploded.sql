SELECT device_id, CAST(pos AS INTEGER) AS pos, tag FROM (
  SELECT device_id, generate_subscripts(tags, 1) - 1 AS pos, unnest(tags) AS tag FROM devices WHERE len(tags) > 0
  UNION ALL SELECT device_id, NULL, NULL FROM devices WHERE tags IS NULL OR len(tags) = 0)
