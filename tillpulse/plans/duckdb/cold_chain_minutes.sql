WITH good AS (
  SELECT msg_id, device_id, lower(trim(metric)) AS metric, value, unit, event_ts, enqueued_ts, seq, payload
  FROM readings
  WHERE lower(trim(metric)) IN ('temperature', 'humidity', 'door_open', 'people_count', 'power_kw')
    AND value IS NOT NULL AND value <> -999
    AND event_ts IS NOT NULL AND event_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND (payload IS NULL OR coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false))),
clean AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY enqueued_ts) AS rn FROM good) WHERE rn = 1)
, t AS (SELECT c.*, d.min_ok, d.max_ok FROM clean c JOIN devices d ON c.device_id = d.device_id
        WHERE c.metric = 'temperature' AND (d.min_ok IS NOT NULL OR d.max_ok IS NOT NULL)),
u AS (SELECT *, (epoch_us(lead(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts, seq, msg_id)) - epoch_us(event_ts)) / 60000000.0 AS gap FROM t),
g AS (SELECT *, CASE WHEN gap IS NOT NULL THEN least(gap, 30.0) END AS cover,
             (max_ok IS NOT NULL AND value > max_ok) OR (min_ok IS NOT NULL AND value < min_ok) AS oor FROM u)
SELECT device_id, CAST(event_ts AS DATE) AS day, count(*) AS readings, coalesce(sum(cover) FILTER (WHERE oor), 0.0) AS out_minutes
FROM g GROUP BY 1, 2
