SELECT receipt_id, line_no, product_id, qty, unit_price, discount, promo_code, scanned_at
FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id, line_no, product_id, qty, unit_price, discount, promo_code, scanned_at) AS rn
      FROM receipt_lines)
WHERE rn > 1
