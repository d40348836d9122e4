SELECT *, strftime(opened_at, '%Y-%m') AS month FROM (SELECT DISTINCT * FROM receipts)
WHERE strftime(opened_at, '%Y-%m') <> '2025-05' OR status = 'COMPLETED'
