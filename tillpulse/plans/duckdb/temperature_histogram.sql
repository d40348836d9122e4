WITH good AS (
  SELECT msg_id, device_id, lower(trim(metric)) AS metric, value, unit, event_ts, enqueued_ts, seq, payload
  FROM readings
  WHERE lower(trim(metric)) IN ('temperature', 'humidity', 'door_open', 'people_count', 'power_kw')
    AND value IS NOT NULL AND value <> -999
    AND event_ts IS NOT NULL AND event_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND (payload IS NULL OR coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false))),
clean AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY enqueued_ts) AS rn FROM good) WHERE rn = 1)
, b AS (SELECT device_type, CASE WHEN value_c < -30 THEN 0 WHEN value_c >= 40 THEN 36 ELSE CAST(floor((value_c + 30) / 2) + 1 AS INTEGER) END AS bin FROM (SELECT c.*, CASE WHEN c.unit = 'F' THEN (c.value - 32) * 5 / 9 ELSE c.value END AS value_c, d.device_type FROM clean c JOIN devices d ON c.device_id = d.device_id WHERE c.metric = 'temperature'))
SELECT device_type, b.bin AS bin, CASE WHEN bin > 0 THEN -30.0 + 2 * (bin - 1) END AS lo,
       CASE WHEN bin < 36 THEN -30.0 + 2 * bin END AS hi, count(*) AS n
FROM b GROUP BY device_type, b.bin
