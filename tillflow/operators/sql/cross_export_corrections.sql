per_file AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY transaction_id, export_file
             ORDER BY sale_ts DESC NULLS FIRST, store_id ASC NULLS LAST, upper(trim(sku, ' ')) ASC NULLS LAST,
                      quantity ASC NULLS LAST, unit_price ASC NULLS LAST) AS rn
    FROM pos_sales_raw WHERE transaction_id IS NOT NULL
  ) WHERE rn = 1
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY exported_at, export_file) AS first_rank,
         row_number() OVER (PARTITION BY transaction_id ORDER BY exported_at DESC, export_file DESC) AS last_rank,
         count(*) OVER (PARTITION BY transaction_id) AS n_files
  FROM per_file
)
SELECT f.transaction_id, f.n_files, f.export_file AS first_file, l.export_file AS last_file,
       f.quantity AS first_quantity, l.quantity AS last_quantity, f.sale_ts AS first_sale_ts, l.sale_ts AS last_sale_ts,
       CAST(f.sale_ts AS DATE) <> CAST(l.sale_ts AS DATE) AS date_moved
FROM o f JOIN o l ON f.transaction_id = l.transaction_id AND l.last_rank = 1
WHERE f.first_rank = 1 AND f.n_files > 1
