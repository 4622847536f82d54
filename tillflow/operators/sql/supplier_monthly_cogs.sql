SELECT CAST(date_trunc('month', m.sale_date) AS DATE) AS month_start, d.supplier, CAST(sum(m.quantity) AS BIGINT) AS units,
       CAST(sum(m.quantity * d.unit_cost) AS DECIMAL(22,2)) AS cogs, count(DISTINCT m.product_id) AS n_products
FROM matched m JOIN dim d USING (product_id) GROUP BY 1, 2
