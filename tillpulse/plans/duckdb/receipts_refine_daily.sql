WITH r AS (SELECT * FROM (SELECT DISTINCT * FROM receipts) WHERE store_id IN (SELECT store_id FROM stores)),
l AS (SELECT * FROM (SELECT DISTINCT * FROM receipt_lines) WHERE receipt_id IN (SELECT receipt_id FROM r)
      AND product_id IN (SELECT product_id FROM products)),
pl AS (SELECT receipt_id, count(*) AS n, sum((qty * unit_price - coalesce(discount, 0))) AS v FROM l GROUP BY 1)
SELECT r.store_id, CAST(timezone(s.timezone, r.opened_at) AS DATE) AS business_date, count(*) AS receipts,
       count(DISTINCT r.member_id) AS members, coalesce(sum(pl.n), 0) AS lines,
       count(*) FILTER (WHERE r.status = 'REFUND') AS refunds, CAST(coalesce(sum(pl.v), 0) AS DOUBLE) AS revenue
FROM r JOIN stores s ON r.store_id = s.store_id LEFT JOIN pl ON r.receipt_id = pl.receipt_id
WHERE r.status <> 'VOID' GROUP BY 1, 2
