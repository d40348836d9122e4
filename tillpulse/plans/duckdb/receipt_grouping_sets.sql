SELECT CASE WHEN grouping(store_id) = 0 THEN 'store' WHEN grouping(status) = 0 THEN 'status' ELSE 'all' END AS grp,
       store_id, status, count(*) AS receipts, count(DISTINCT member_id) AS members
FROM (SELECT DISTINCT * FROM receipts)
GROUP BY GROUPING SETS ((store_id), (status), ())
