SELECT receipt_id, measure, value FROM (
  SELECT receipt_id, 'total_amount' AS measure, CAST(total_amount AS DOUBLE) AS value FROM (SELECT DISTINCT * FROM receipts)
  UNION ALL SELECT receipt_id, 'installments', CAST(installments AS DOUBLE) FROM (SELECT DISTINCT * FROM receipts)
  UNION ALL SELECT receipt_id, 'duration_s', (epoch_us(closed_at) - epoch_us(opened_at)) / 1000000.0 FROM (SELECT DISTINCT * FROM receipts)
)
