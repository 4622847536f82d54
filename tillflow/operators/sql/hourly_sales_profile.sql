SELECT store_id, CAST(hour(sale_ts) AS INTEGER) AS sale_hour, count(*) AS n_transactions,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue, count(DISTINCT sale_date) AS n_days
FROM fact GROUP BY 1, 2
