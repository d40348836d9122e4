WITH good AS (
  SELECT msg_id, device_id, event_ts, enqueued_ts, seq, payload
  FROM readings
  WHERE lower(trim(metric)) IN ('temperature', 'humidity', 'door_open', 'people_count', 'power_kw')
    AND value IS NOT NULL AND value <> -999
    AND event_ts IS NOT NULL AND event_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND (payload IS NULL OR coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false))),
clean AS (
  SELECT msg_id, device_id, event_ts, seq, TRY_CAST(json_extract(payload, '$.bat') AS INTEGER) AS bat
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY enqueued_ts) AS rn FROM good) WHERE rn = 1),
line AS (
  SELECT device_id, count(*) AS readings, max(event_ts) AS last_ts,
         arg_max(bat, struct_pack(a := event_ts, b := seq, c := msg_id)) AS last_bat,
         CASE WHEN min(event_ts) < max(event_ts) THEN
           CASE WHEN min(bat) = max(bat) THEN 0 ELSE regr_slope(bat, epoch_us(event_ts) / 86400000000.0) END END AS slope_per_day,
         avg(bat) AS mean_bat, avg(epoch_us(event_ts) / 86400000000.0) AS mean_day
  FROM clean WHERE bat IS NOT NULL GROUP BY device_id),
ahead AS (
  SELECT *, CASE WHEN slope_per_day < 0 THEN greatest(0,
           (mean_bat + slope_per_day * (epoch_us(last_ts) / 86400000000.0 - mean_day)) / -slope_per_day) END AS days_left FROM line)
SELECT device_id, readings, last_ts, last_bat, CAST(slope_per_day AS DOUBLE) AS slope_per_day, CAST(days_left AS DOUBLE) AS days_left,
       last_bat < 20 OR coalesce(days_left <= 30, false) AS at_risk
FROM ahead
