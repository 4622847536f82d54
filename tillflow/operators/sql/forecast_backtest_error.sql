daily AS (SELECT product_id, store_id, sale_date, sum(quantity) AS total_qty FROM matched GROUP BY 1, 2, 3),
ma AS (
  SELECT product_id, store_id, sale_date,
         CAST(round(CAST(sum(total_qty) OVER w AS DECIMAL(20,0)) / count(*) OVER w, 3) AS DECIMAL(12,3)) AS moving_avg_qty,
         lead(total_qty) OVER (PARTITION BY product_id, store_id ORDER BY sale_date) AS next_qty
  FROM daily
  WINDOW w AS (PARTITION BY product_id, store_id ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT product_id, store_id, count(*) AS n_points,
       CAST(avg(abs(next_qty - moving_avg_qty)) AS DOUBLE) AS mae,
       CAST(avg(next_qty - moving_avg_qty) AS DOUBLE) AS bias
FROM ma WHERE next_qty IS NOT NULL GROUP BY 1, 2
