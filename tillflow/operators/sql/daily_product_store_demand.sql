SELECT sale_date, product_id, store_id, CAST(sum(quantity) AS BIGINT) AS total_qty, count(*) AS n_transactions
FROM matched GROUP BY 1, 2, 3
