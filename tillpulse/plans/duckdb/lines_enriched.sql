SELECT l.receipt_id, l.line_no, l.qty, r.store_id, s.region_name, p.product_name, p.brand, c.category_name, m.tier
FROM (SELECT DISTINCT * FROM receipt_lines) l LEFT JOIN (SELECT DISTINCT * FROM receipts) r ON l.receipt_id = r.receipt_id
LEFT JOIN stores s ON r.store_id = s.store_id LEFT JOIN products p ON l.product_id = p.product_id
LEFT JOIN categories c ON p.category_id = c.category_id LEFT JOIN members m ON r.member_id = m.member_id
