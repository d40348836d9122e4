WITH good AS (
  SELECT msg_id, device_id, event_ts, enqueued_ts, payload
  FROM readings
  WHERE lower(trim(metric)) IN ('temperature', 'humidity', 'door_open', 'people_count', 'power_kw')
    AND value IS NOT NULL AND value <> -999
    AND event_ts IS NOT NULL AND event_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND (payload IS NULL OR coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false))),
clean AS (
  SELECT device_id, event_ts, TRY_CAST(json_extract(payload, '$.bat') AS INTEGER) AS bat,
         TRY_CAST(json_extract(payload, '$.rssi') AS INTEGER) AS rssi, json_extract_string(payload, '$.gw') AS gw
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY enqueued_ts) AS rn FROM good) WHERE rn = 1)
SELECT gw, CAST(event_ts AS DATE) AS day, count(*) AS messages, count(DISTINCT device_id) AS devices,
       avg(rssi) AS avg_rssi, min(bat) AS min_bat, count(DISTINCT CASE WHEN bat < 20 THEN device_id END) AS low_battery_devices
FROM clean WHERE gw IS NOT NULL GROUP BY 1, 2
