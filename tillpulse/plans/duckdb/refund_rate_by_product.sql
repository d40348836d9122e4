WITH a AS (SELECT product_id,
  CAST(coalesce(sum(CASE WHEN qty > 0 AND status = 'COMPLETED' THEN qty END), 0) AS DOUBLE) AS sold_qty,
  CAST(-coalesce(sum(CASE WHEN qty < 0 AND status = 'REFUND' THEN qty END), 0) AS DOUBLE) AS refunded_qty
  FROM (SELECT l.*, r.store_id, r.status FROM (SELECT DISTINCT * FROM receipt_lines) l JOIN (SELECT DISTINCT * FROM receipts) r ON l.receipt_id = r.receipt_id) WHERE product_id IS NOT NULL GROUP BY 1)
SELECT product_id, sold_qty, refunded_qty, CASE WHEN sold_qty <> 0 THEN refunded_qty / sold_qty END AS refund_rate
FROM a WHERE sold_qty <> 0 OR refunded_qty <> 0
