SELECT store_id, date_trunc('hour', sale_ts) AS window_start,
       date_trunc('hour', sale_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_transactions, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
FROM ifact
GROUP BY store_id, date_trunc('hour', sale_ts)
