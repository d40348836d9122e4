SELECT product_id, count(*) AS lines, CAST(sum(qty) AS DOUBLE) AS qty,
       CAST(sum(qty * unit_price) AS DOUBLE) / CAST(sum(qty) AS DOUBLE) AS avg_price
FROM (SELECT DISTINCT * FROM receipt_lines) WHERE qty > 0 AND product_id IS NOT NULL GROUP BY 1
