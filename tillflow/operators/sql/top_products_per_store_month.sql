t AS (
  SELECT store_id, CAST(date_trunc('month', sale_date) AS DATE) AS month_start, product_id,
         CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
  FROM matched GROUP BY 1, 2, 3
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_id, month_start ORDER BY revenue DESC, product_id ASC) AS INTEGER) AS product_rank
  FROM t
)
SELECT store_id, month_start, product_rank, product_id, revenue, units FROM r WHERE product_rank <= 10
