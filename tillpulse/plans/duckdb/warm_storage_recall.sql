WITH RECURSIVE walk AS (
  SELECT category_id, category_name AS root FROM categories WHERE parent_id IS NULL
  UNION ALL SELECT c.category_id, w.root FROM categories c JOIN walk w ON c.parent_id = w.category_id),
good AS (
  SELECT msg_id, device_id, lower(trim(metric)) AS metric, value, unit, event_ts, enqueued_ts, seq, payload
  FROM readings
  WHERE lower(trim(metric)) IN ('temperature', 'humidity', 'door_open', 'people_count', 'power_kw')
    AND value IS NOT NULL AND value <> -999
    AND event_ts IS NOT NULL AND event_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND (payload IS NULL OR coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false))),
clean AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY enqueued_ts) AS rn FROM good) WHERE rn = 1)
, t AS (SELECT c.*, d.store_id, d.min_ok, d.max_ok,
               (d.max_ok IS NOT NULL AND c.value > d.max_ok) OR (d.min_ok IS NOT NULL AND c.value < d.min_ok) AS oor
        FROM clean c JOIN devices d ON c.device_id = d.device_id
        WHERE c.metric = 'temperature' AND (d.min_ok IS NOT NULL OR d.max_ok IS NOT NULL)),
w AS (SELECT *, lag(oor) OVER o AS prev_oor,
             first_value(CASE WHEN NOT oor THEN event_ts END IGNORE NULLS) OVER (o ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_in
      FROM t WINDOW o AS (PARTITION BY device_id ORDER BY event_ts, seq, msg_id)),
spells AS (
  SELECT w.device_id, w.store_id, d.device_type, w.event_ts AS warm_from, w.next_in AS warm_until
  FROM w JOIN devices d ON w.device_id = d.device_id
  WHERE oor AND (prev_oor IS NULL OR NOT prev_oor) AND w.max_ok IS NOT NULL AND w.value > w.max_ok),
sold AS (
  SELECT l.*, r.store_id, r.member_id,
         CASE k.root WHEN 'Dairy & Chilled' THEN 'fridge_sensor' WHEN 'Frozen' THEN 'freezer_sensor' END AS device_type
  FROM (SELECT DISTINCT * FROM receipt_lines WHERE qty > 0) l
  JOIN (SELECT DISTINCT receipt_id, store_id, member_id FROM receipts WHERE status = 'COMPLETED') r ON l.receipt_id = r.receipt_id
  JOIN products p ON l.product_id = p.product_id JOIN walk k ON p.category_id = k.category_id)
SELECT receipt_id, line_no, product_id, qty, store_id, member_id, scanned_at, warm_devices FROM (
  SELECT s.*, (SELECT count(DISTINCT device_id) FROM spells x
               WHERE x.store_id = s.store_id AND x.device_type = s.device_type AND x.warm_from <= s.scanned_at
                 AND (x.warm_until IS NULL OR x.warm_until > s.scanned_at)) AS warm_devices FROM sold s)
WHERE warm_devices > 0
