WITH bought AS (
  SELECT r.member_id, l.product_id, r.opened_at, r.opened_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' AS later
  FROM receipts r JOIN receipt_lines l ON r.receipt_id = l.receipt_id
  WHERE r.status = 'COMPLETED' AND r.member_id IS NOT NULL AND l.qty > 0
    AND r.opened_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND r.opened_at < TIMESTAMPTZ '2025-07-01 00:00:00+00')
SELECT member_id, product_id, max(opened_at) AS last_bought FROM bought b
WHERE NOT later AND product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM bought x WHERE x.later AND x.member_id = b.member_id)
GROUP BY 1, 2
