SELECT store_id, strftime(opened_at, '%Y-%m') AS month, count(*) AS receipts, CAST(sum(total_amount) AS DOUBLE) AS total
FROM (SELECT DISTINCT * FROM receipts) WHERE strftime(opened_at, '%Y-%m') IN ('2025-01', '2025-02') GROUP BY 1, 2
