WITH done AS (SELECT DISTINCT receipt_id FROM receipts WHERE status = 'COMPLETED'),
daily AS (SELECT l.product_id, CAST(l.scanned_at AS DATE) AS day, sum(l.qty) AS q
          FROM (SELECT DISTINCT * FROM receipt_lines) l JOIN done ON l.receipt_id = done.receipt_id
          WHERE l.qty > 0 AND l.product_id IS NOT NULL GROUP BY 1, 2),
ch AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY effective_from, price_change_id) AS old_price,
              CAST(effective_from AS DATE) AS d FROM price_changes)
SELECT c.price_change_id, c.product_id, c.reason, c.effective_from, c.old_price, c.price AS new_price,
       coalesce(CAST(sum(CASE WHEN x.day < c.d THEN x.q END) AS DOUBLE), 0.0) AS qty_before,
       coalesce(CAST(sum(CASE WHEN x.day >= c.d THEN x.q END) AS DOUBLE), 0.0) AS qty_after
FROM ch c LEFT JOIN daily x ON x.product_id = c.product_id AND x.day >= c.d - INTERVAL 7 DAY AND x.day < c.d + INTERVAL 7 DAY
WHERE c.reason <> 'initial'
GROUP BY 1, 2, 3, 4, 5, 6
