WITH r AS (SELECT * FROM (SELECT DISTINCT * FROM receipts))
SELECT f.receipt_id, f.orig_receipt_id,
       CASE WHEN f.orig_receipt_id IS NULL THEN NULL ELSE o.receipt_id IS NOT NULL END AS orig_found,
       CASE WHEN o.receipt_id IS NOT NULL THEN f.store_id = o.store_id END AS same_store,
       CASE WHEN o.receipt_id IS NOT NULL THEN CAST(trunc((epoch_us(f.opened_at) - epoch_us(o.opened_at)) / 86400000000.0) AS INTEGER) END AS days_after,
       CASE WHEN o.receipt_id IS NOT NULL THEN abs(f.total_amount) > o.total_amount END AS exceeds
FROM r f LEFT JOIN r o ON f.orig_receipt_id = o.receipt_id
WHERE f.status = 'REFUND'
