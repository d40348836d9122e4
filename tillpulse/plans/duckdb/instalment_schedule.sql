WITH r AS (
  SELECT r.receipt_id, r.installments AS k, CAST(r.total_amount * 100 AS BIGINT) AS c,
         CAST(timezone(s.timezone, r.opened_at) AS DATE) AS d
  FROM (SELECT DISTINCT * FROM receipts) r JOIN stores s ON r.store_id = s.store_id
  WHERE r.status = 'COMPLETED' AND r.installments >= 2)
SELECT receipt_id, CAST(n AS INTEGER) AS n, CAST(d + to_months(CAST(n AS INTEGER)) AS DATE) AS due_date,
       CAST((floor(c / k) + CASE WHEN n = 1 THEN c - k * floor(c / k) ELSE 0 END) / 100 AS DECIMAL(12,2)) AS amount
FROM r, range(1, k + 1) t(n)
