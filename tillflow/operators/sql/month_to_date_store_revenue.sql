daily AS (SELECT store_id, sale_date, sum(revenue) AS revenue FROM fact GROUP BY 1, 2)
SELECT store_id, sale_date, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY store_id, date_trunc('month', sale_date) ORDER BY sale_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS mtd_revenue
FROM daily
