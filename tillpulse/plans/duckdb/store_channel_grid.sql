WITH c AS (SELECT DISTINCT channel FROM receipts),
n AS (SELECT store_id, channel, count(*) AS k FROM (SELECT DISTINCT * FROM receipts) WHERE status <> 'VOID' GROUP BY 1, 2)
SELECT s.store_id, c.channel, coalesce(n.k, 0) AS receipts
FROM stores s CROSS JOIN c LEFT JOIN n ON n.store_id = s.store_id AND n.channel = c.channel
