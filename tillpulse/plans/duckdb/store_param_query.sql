SELECT receipt_id, opened_at, member_id, total_amount FROM (SELECT DISTINCT * FROM receipts)
WHERE store_id = 1001 AND status = 'COMPLETED'
  AND opened_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND opened_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'
