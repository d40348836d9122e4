WITH good AS (
  SELECT msg_id, device_id, lower(trim(metric)) AS metric, value, unit, event_ts, enqueued_ts, seq, payload
  FROM readings
  WHERE lower(trim(metric)) IN ('temperature', 'humidity', 'door_open', 'people_count', 'power_kw')
    AND value IS NOT NULL AND value <> -999
    AND event_ts IS NOT NULL AND event_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND (payload IS NULL OR coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false))),
clean AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY enqueued_ts) AS rn FROM good) WHERE rn = 1)
SELECT device_id, date_trunc('hour', event_ts) AS hour,
       avg(value) FILTER (WHERE metric = 'temperature') AS temperature, avg(value) FILTER (WHERE metric = 'humidity') AS humidity,
       avg(value) FILTER (WHERE metric = 'power_kw') AS power_kw, sum(value) FILTER (WHERE metric = 'people_count') AS people_count,
       max(value) FILTER (WHERE metric = 'door_open') AS door_open
FROM clean GROUP BY 1, 2
