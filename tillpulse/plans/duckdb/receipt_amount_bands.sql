WITH bands(band_lo, band_hi) AS (VALUES (0.0, 5.0), (5.0, 20.0), (20.0, 50.0), (50.0, 100.0), (100.0, 500.0), (500.0, NULL))
SELECT CAST(b.band_lo AS DOUBLE) AS band_lo, CAST(b.band_hi AS DOUBLE) AS band_hi, count(r.receipt_id) AS receipts,
       coalesce(CAST(sum(r.total_amount) AS DOUBLE), 0.0) AS total
FROM bands b LEFT JOIN (SELECT * FROM (SELECT DISTINCT * FROM receipts) WHERE status <> 'VOID') r
  ON r.total_amount >= b.band_lo AND (b.band_hi IS NULL OR r.total_amount < b.band_hi)
GROUP BY 1, 2
