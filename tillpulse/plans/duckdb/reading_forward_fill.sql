WITH r AS (SELECT msg_id, device_id, lower(trim(metric)) AS metric, value, event_ts, enqueued_ts, seq FROM readings
           WHERE lower(trim(metric)) IS NOT NULL AND event_ts IS NOT NULL),
d AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY enqueued_ts) AS rn FROM r) WHERE rn = 1)
SELECT msg_id, device_id, metric, event_ts, value,
       last_value(CASE WHEN value IS NOT NULL AND value <> -999 THEN value END IGNORE NULLS)
         OVER (PARTITION BY device_id, metric ORDER BY event_ts, seq, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_value
FROM d
