SELECT product_id, sku, product_name, CASE WHEN product_id % 2 = 0 THEN list_price END AS list_price,
       CASE WHEN product_id % 2 <> 0 THEN brand END AS brand, CASE WHEN product_id % 2 <> 0 THEN attrs END AS attrs,
       CASE WHEN product_id % 2 = 0 THEN 'a' ELSE 'b' END AS load
FROM products
