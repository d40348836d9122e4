SELECT CAST(position AS INTEGER) AS position, receipt_id, store_id, total_amount FROM (
  SELECT receipt_id, store_id, total_amount, row_number() OVER (ORDER BY total_amount DESC, receipt_id) AS position FROM (SELECT DISTINCT * FROM receipts))
WHERE position BETWEEN 11 AND 30
