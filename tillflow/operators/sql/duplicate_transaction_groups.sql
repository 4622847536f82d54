SELECT transaction_id, count(*) AS n_rows,
       count(DISTINCT (transaction_id, store_id, sku, sale_ts, quantity, unit_price)) AS n_distinct_rows,
       count(DISTINCT export_file) AS n_files, min(sale_ts) AS min_sale_ts, max(sale_ts) AS max_sale_ts
FROM pos_sales_raw WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
