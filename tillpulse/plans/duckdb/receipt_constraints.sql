WITH r AS (SELECT DISTINCT * FROM receipts), l AS (SELECT DISTINCT * FROM receipt_lines),
tot AS (SELECT receipt_id, sum((qty * unit_price - coalesce(discount, 0))) AS s FROM l GROUP BY 1),
counts AS (
  SELECT 'duplicate_receipt_rows' AS rule, (SELECT count(*) FROM receipts) - (SELECT count(*) FROM r) AS violations
  UNION ALL SELECT 'store_ref', count(*) FROM r WHERE store_id NOT IN (SELECT store_id FROM stores)
  UNION ALL SELECT 'member_ref', count(*) FROM r WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members)
                AND member_id NOT IN (SELECT member_id FROM member_updates)
  UNION ALL SELECT 'closed_before_opened', count(*) FROM r WHERE closed_at < opened_at
  UNION ALL SELECT 'total_mismatch', count(*) FROM r LEFT JOIN tot ON r.receipt_id = tot.receipt_id WHERE abs(r.total_amount - coalesce(tot.s, 0)) > 0.005
  UNION ALL SELECT 'refund_without_origin', count(*) FROM r WHERE status = 'REFUND' AND orig_receipt_id IS NULL
  UNION ALL SELECT 'duplicate_line_rows', (SELECT count(*) FROM receipt_lines) - (SELECT count(*) FROM l)
  UNION ALL SELECT 'line_key', count(*) FROM (SELECT receipt_id, line_no FROM l GROUP BY 1, 2 HAVING count(*) >= 2)
  UNION ALL SELECT 'product_ref', count(*) FROM l WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT 'orphan_line', count(*) FROM l WHERE receipt_id NOT IN (SELECT receipt_id FROM receipts))
SELECT rule, violations FROM counts WHERE violations > 0
