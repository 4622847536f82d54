pts AS (
  SELECT product_id, store_id, sale_date, sum(quantity) AS q, avg(unit_price) AS p
  FROM matched GROUP BY 1, 2, 3
),
xy AS (SELECT product_id, p, ln(CAST(q AS DOUBLE)) AS y, ln(CAST(p AS DOUBLE)) AS x FROM pts WHERE q > 0 AND p > 0)
SELECT product_id, count(*) AS n_points, regr_slope(y, x) AS elasticity, regr_intercept(y, x) AS intercept
FROM xy GROUP BY product_id
HAVING count(*) >= 10 AND min(p) < max(p)
