SELECT receipt_id, line_no, product_id, CAST(qty * unit_price AS DOUBLE) AS gross,
       CAST(coalesce(discount, 0) AS DOUBLE) AS discount_amt,
       CAST(qty * unit_price - coalesce(discount, 0) AS DOUBLE) AS net,
       CASE WHEN qty * unit_price <> 0 THEN CAST(round(100 * coalesce(discount, 0) / (qty * unit_price), 2) AS DOUBLE) END AS discount_pct
FROM receipt_lines
