daily AS (SELECT product_id, store_id, sale_date, sum(quantity) AS total_qty FROM matched GROUP BY 1, 2, 3)
SELECT product_id, store_id, sale_date AS as_of_date, 7 AS window_days,
       CAST(round(CAST(sum(total_qty) OVER w AS DECIMAL(20,0)) / 7, 3) AS DECIMAL(12,3)) AS moving_avg_qty
FROM daily
WINDOW w AS (PARTITION BY product_id, store_id ORDER BY sale_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
