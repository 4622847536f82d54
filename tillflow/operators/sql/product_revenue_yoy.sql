pm AS (
  SELECT product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month_start, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
  FROM matched GROUP BY 1, 2
)
SELECT a.product_id, a.month_start, a.revenue, b.revenue AS prior_year_revenue,
       CAST(a.revenue - b.revenue AS DECIMAL(23,2)) AS yoy_change
FROM pm a LEFT JOIN pm b ON a.product_id = b.product_id AND b.month_start = CAST(a.month_start - INTERVAL 12 MONTH AS DATE)
