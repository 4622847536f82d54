SELECT sale_date, product_id, CAST(sum(quantity) AS INTEGER) AS total_qty,
       CAST(sum(revenue) AS DECIMAL(12,2)) AS total_revenue
FROM ifact WHERE product_id IS NOT NULL
GROUP BY sale_date, product_id
