WITH RECURSIVE w(category_id, root_id, depth, path) AS (
  SELECT category_id, category_id, 0, category_name FROM categories WHERE parent_id IS NULL
  UNION ALL
  SELECT c.category_id, w.root_id, w.depth + 1, w.path || ' > ' || c.category_name FROM categories c JOIN w ON c.parent_id = w.category_id)
SELECT category_id, root_id, CAST(depth AS INTEGER) AS depth, path,
       NOT EXISTS (SELECT 1 FROM categories k WHERE k.parent_id = w.category_id) AS is_leaf
FROM w
