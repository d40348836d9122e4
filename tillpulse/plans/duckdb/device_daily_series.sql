WITH good AS (
  SELECT msg_id, device_id, lower(trim(metric)) AS metric, value, unit, event_ts, enqueued_ts, seq, payload
  FROM readings
  WHERE lower(trim(metric)) IN ('temperature', 'humidity', 'door_open', 'people_count', 'power_kw')
    AND value IS NOT NULL AND value <> -999
    AND event_ts IS NOT NULL AND event_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND (payload IS NULL OR coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false))),
clean AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY enqueued_ts) AS rn FROM good) WHERE rn = 1)
, daily AS (SELECT device_id, CAST(event_ts AS DATE) AS day, count(*) AS n FROM clean GROUP BY 1, 2),
span AS (SELECT device_id, min(day) AS lo, max(day) AS hi FROM daily GROUP BY 1),
days AS (SELECT device_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT days.device_id, days.day, coalesce(n, 0) AS readings, coalesce(n, 0) = 0 AS filled
FROM days LEFT JOIN daily ON days.device_id = daily.device_id AND days.day = daily.day
