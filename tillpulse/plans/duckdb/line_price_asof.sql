WITH l AS (SELECT * FROM (SELECT DISTINCT * FROM receipt_lines)),
m AS (
  SELECT l.receipt_id, l.line_no, l.product_id, l.unit_price, l.scanned_at, l.qty, l.discount, l.promo_code,
         p.price_change_id, p.price AS list_price,
         row_number() OVER (PARTITION BY l.receipt_id, l.line_no, l.product_id, l.qty, l.unit_price, l.discount, l.promo_code, l.scanned_at
                            ORDER BY p.effective_from DESC NULLS LAST, p.price_change_id DESC NULLS LAST) AS rn
  FROM l LEFT JOIN price_changes p ON p.product_id = l.product_id AND p.effective_from <= l.scanned_at)
SELECT receipt_id, line_no, product_id, unit_price, price_change_id, list_price,
       CAST(unit_price - list_price AS DOUBLE) AS price_gap
FROM m WHERE rn = 1
