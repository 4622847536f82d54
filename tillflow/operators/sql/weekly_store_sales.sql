SELECT store_id, CAST(date_trunc('week', sale_date) AS DATE) AS week_start, count(*) AS n_transactions,
       CAST(sum(quantity) AS BIGINT) AS total_qty, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
FROM fact GROUP BY 1, 2
