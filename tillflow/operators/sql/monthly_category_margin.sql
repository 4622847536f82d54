agg AS (
  SELECT CAST(date_trunc('month', m.sale_date) AS DATE) AS month_start, lower(trim(d.category, ' ')) AS category,
         sum(m.revenue) AS revenue, sum(m.quantity * d.unit_cost) AS cogs
  FROM matched m JOIN dim d USING (product_id) GROUP BY 1, 2
)
SELECT month_start, category, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(cogs AS DECIMAL(22,2)) AS cogs,
       CAST(revenue - cogs AS DECIMAL(22,2)) AS gross_margin,
       CASE WHEN revenue <> 0 THEN CAST(revenue - cogs AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_ratio
FROM agg
