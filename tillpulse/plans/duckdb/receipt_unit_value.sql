WITH items AS (SELECT receipt_id, sum(qty) AS items FROM (SELECT DISTINCT * FROM receipt_lines) GROUP BY 1),
x AS (SELECT r.receipt_id, r.total_amount, i.items,
             CAST(r.total_amount * 100 AS HUGEINT) * 1000 AS a, CAST(i.items * 1000 AS HUGEINT) AS b
      FROM (SELECT DISTINCT * FROM receipts) r JOIN items i ON r.receipt_id = i.receipt_id)
SELECT receipt_id, CAST(items AS DOUBLE) AS items,
       CASE WHEN b <> 0 THEN sign(a) * sign(b) * ((2 * abs(a) + abs(b)) // (2 * abs(b))) / 100.0 END AS avg_item,
       CASE WHEN total_amount > 0 THEN log10(CAST(total_amount AS DOUBLE)) END AS log10_total,
       CAST(floor(total_amount) AS BIGINT) AS total_floor, CAST(abs(total_amount) AS DOUBLE) AS abs_total
FROM x
