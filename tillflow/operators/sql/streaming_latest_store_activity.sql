last_files AS (
  SELECT store_id, arg_max(export_file, (exported_at, export_file)) AS last_file
  FROM pos_sales_raw WHERE store_id IS NOT NULL GROUP BY store_id
)
SELECT f.store_id, max(f.sale_ts) AS last_sale_ts, count(*) AS n_transactions,
       CAST(sum(f.revenue) AS DECIMAL(22,2)) AS revenue, any_value(l.last_file) AS last_file
FROM ifact f LEFT JOIN last_files l ON l.store_id = f.store_id
GROUP BY f.store_id
