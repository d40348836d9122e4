WITH r AS (SELECT r.*, timezone(s.timezone, r.opened_at) AS local_opened FROM (SELECT DISTINCT * FROM receipts) r JOIN stores s ON r.store_id = s.store_id)
SELECT receipt_id, local_opened, CAST(local_opened AS DATE) AS local_date,
       CAST(isodow(local_opened) AS INTEGER) AS iso_weekday, CAST(weekofyear(local_opened) AS INTEGER) AS iso_week,
       CAST(hour(local_opened) AS INTEGER) AS local_hour,
       CAST(date_trunc('month', CAST(local_opened AS DATE)) AS DATE) AS month_start,
       CAST(trunc((epoch_us(closed_at) - epoch_us(opened_at)) / 1000000.0) AS BIGINT) AS duration_s,
       CAST(CAST(local_opened AS DATE) - DATE '2025-01-01' AS INTEGER) AS day_index
FROM r
