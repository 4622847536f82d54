sold AS (SELECT DISTINCT transaction_id, product_id FROM bfact WHERE product_id IS NOT NULL AND quantity > 0),
held AS (SELECT product_id, count(*) AS n FROM sold GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both
  FROM sold a JOIN sold b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT product_a, product_b, n_both, a.n AS n_a, b.n AS n_b,
       n_both * (SELECT count(DISTINCT transaction_id) FROM sold)::DOUBLE / (a.n * b.n) AS lift
FROM pairs JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b
