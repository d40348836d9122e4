WITH good AS (
  SELECT msg_id, device_id, lower(trim(metric)) AS metric, value, unit, event_ts, enqueued_ts, seq, payload
  FROM readings
  WHERE lower(trim(metric)) IN ('temperature', 'humidity', 'door_open', 'people_count', 'power_kw')
    AND value IS NOT NULL AND value <> -999
    AND event_ts IS NOT NULL AND event_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND (payload IS NULL OR coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false))),
clean AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY enqueued_ts) AS rn FROM good) WHERE rn = 1)
, v AS (SELECT d.store_id, date_trunc('hour', c.event_ts) AS hour, sum(c.value) AS visitors FROM clean c JOIN devices d ON c.device_id = d.device_id
        WHERE c.metric = 'people_count' GROUP BY 1, 2),
r AS (SELECT store_id, date_trunc('hour', opened_at) AS hour, count(*) AS receipts FROM (SELECT DISTINCT * FROM receipts) WHERE status <> 'VOID' GROUP BY 1, 2)
SELECT coalesce(v.store_id, r.store_id) AS store_id, coalesce(v.hour, r.hour) AS hour, coalesce(v.visitors, 0.0) AS visitors,
       coalesce(r.receipts, 0) AS receipts, CASE WHEN coalesce(v.visitors, 0.0) <> 0 THEN coalesce(r.receipts, 0) / v.visitors END AS conversion
FROM v FULL OUTER JOIN r ON v.store_id = r.store_id AND v.hour = r.hour
