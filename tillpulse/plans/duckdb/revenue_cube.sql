SELECT channel, pay_method, CAST(grouping(channel) AS INTEGER) AS g_channel, CAST(grouping(pay_method) AS INTEGER) AS g_pay,
       count(*) AS receipts, CAST(sum(total_amount) AS DOUBLE) AS total
FROM (SELECT DISTINCT * FROM receipts) WHERE status = 'COMPLETED'
GROUP BY CUBE (channel, pay_method)
