SELECT receipt_id, status,
       CASE WHEN status = 'VOID' THEN 'void' WHEN status = 'REFUND' THEN 'refund'
            WHEN total_amount < 10 THEN 'small' WHEN total_amount < 50 THEN 'medium' ELSE 'large' END AS size_class,
       coalesce(pay_method, 'none') AS payer,
       CASE WHEN member_id IS NULL THEN 'anonymous' WHEN member_id = 3000000000000 THEN 'staff' ELSE 'member' END AS shopper
FROM (SELECT DISTINCT * FROM receipts)
