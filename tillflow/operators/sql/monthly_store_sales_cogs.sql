SELECT CAST(date_trunc('month', m.sale_date) AS DATE) AS month_start, m.store_id,
       CAST(sum(m.revenue) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(m.quantity * d.unit_cost) AS DECIMAL(22,2)) AS cogs
FROM matched m JOIN dim d USING (product_id)
GROUP BY 1, 2
