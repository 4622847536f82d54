SELECT store_id, CAST(date_trunc('month', sale_date) AS DATE) AS month_start, count(*) AS n_return_lines,
       CAST(sum(-quantity) AS BIGINT) AS return_units, CAST(-sum(revenue) AS DECIMAL(22,2)) AS return_value
FROM fact WHERE quantity < 0 GROUP BY 1, 2
