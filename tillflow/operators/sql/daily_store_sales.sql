SELECT store_id, sale_date, count(*) AS n_transactions, CAST(sum(quantity) AS BIGINT) AS total_qty,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE product_id IS NOT NULL), 0) AS DECIMAL(22,2)) AS matched_revenue
FROM fact GROUP BY 1, 2
