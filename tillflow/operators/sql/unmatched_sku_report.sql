SELECT sku_norm, count(*) AS n_transactions, CAST(sum(quantity) AS BIGINT) AS total_qty,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue, min(sale_date) AS first_sale_date,
       max(sale_date) AS last_sale_date, count(DISTINCT store_id) AS n_stores
FROM fact WHERE product_id IS NULL GROUP BY sku_norm
