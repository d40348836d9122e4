SELECT product_id, rnk::INT AS rnk, substitute_id, price_gap FROM (
  SELECT g.product_id, s.product_id AS substitute_id, s.list_price - g.list_price AS price_gap,
         row_number() OVER (PARTITION BY g.product_id ORDER BY abs(s.list_price - g.list_price), s.product_id) AS rnk
  FROM products g JOIN products s ON g.category_id = s.category_id WHERE NOT g.is_active AND s.is_active)
WHERE rnk <= 3
