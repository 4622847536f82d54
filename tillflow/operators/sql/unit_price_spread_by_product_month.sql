SELECT m.product_id, CAST(date_trunc('month', m.sale_date) AS DATE) AS month_start, count(*) AS n_lines,
       min(m.unit_price) AS min_price, max(m.unit_price) AS max_price, avg(CAST(m.unit_price AS DOUBLE)) AS avg_price,
       d.unit_cost, count(*) FILTER (WHERE m.unit_price < d.unit_cost) AS n_below_cost
FROM matched m JOIN dim d USING (product_id)
WHERE m.quantity > 0
GROUP BY m.product_id, 2, d.unit_cost
