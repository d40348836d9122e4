WITH good AS (
  SELECT msg_id, device_id, lower(trim(metric)) AS metric, value, unit, event_ts, enqueued_ts, seq, payload
  FROM readings
  WHERE lower(trim(metric)) IN ('temperature', 'humidity', 'door_open', 'people_count', 'power_kw')
    AND value IS NOT NULL AND value <> -999
    AND event_ts IS NOT NULL AND event_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND (payload IS NULL OR coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false))),
clean AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY enqueued_ts) AS rn FROM good) WHERE rn = 1)
SELECT d.device_type, c.metric, count(DISTINCT c.device_id) AS devices, count(*) AS n, avg(c.value) AS avg_value,
       min(c.value) AS min_value, max(c.value) AS max_value
FROM clean c JOIN devices d ON c.device_id = d.device_id GROUP BY 1, 2 HAVING count(*) >= 100
