WITH baskets AS (
  SELECT DISTINCT r.member_id, l.product_id FROM receipts r JOIN receipt_lines l ON r.receipt_id = l.receipt_id
  WHERE r.status = 'COMPLETED' AND r.member_id IS NOT NULL AND l.product_id IS NOT NULL AND l.qty > 0),
sizes AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
sims AS (
  SELECT b.p, b.q, b.n / sqrt(x.n * y.n) AS sim
  FROM (SELECT a.product_id AS p, b.product_id AS q, count(*) AS n FROM baskets a JOIN baskets b ON a.member_id = b.member_id
        WHERE a.product_id <> b.product_id GROUP BY 1, 2) b
  JOIN sizes x ON b.p = x.product_id JOIN sizes y ON b.q = y.product_id),
scores AS (
  SELECT b.member_id, s.p AS product_id, round(sum(s.sim), 9) AS score
  FROM baskets b JOIN sims s ON b.product_id = s.q JOIN products p ON s.p = p.product_id AND p.is_active
  GROUP BY 1, 2)
SELECT member_id, product_id, rnk::INT AS rnk, score FROM (
  SELECT s.*, row_number() OVER (PARTITION BY s.member_id ORDER BY score DESC, s.product_id) AS rnk
  FROM scores s ANTI JOIN baskets b ON s.member_id = b.member_id AND s.product_id = b.product_id WHERE score > 0)
WHERE rnk <= 10
