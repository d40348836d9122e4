SELECT receipt_id, line_no, CAST(round(qty * unit_price - coalesce(discount, 0), 2) AS DECIMAL(18,2)) AS net FROM (SELECT DISTINCT * FROM receipt_lines)
