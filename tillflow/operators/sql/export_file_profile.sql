per_id AS (
  SELECT export_file, transaction_id, count(*) AS n FROM pos_sales_raw GROUP BY 1, 2
),
ids AS (
  SELECT export_file, count(*) FILTER (WHERE transaction_id IS NOT NULL) AS n_distinct_ids,
         count(*) FILTER (WHERE transaction_id IS NOT NULL AND n > 1) AS n_repeated_ids
  FROM per_id GROUP BY 1
),
rows_ AS (
  SELECT export_file, max(exported_at) AS exported_at, count(*) AS n_rows,
         count(*) FILTER (WHERE transaction_id IS NULL) AS n_null_ids,
         count(*) FILTER (WHERE CAST(regexp_extract(export_file, '(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE)
                                 - CAST(sale_ts AS DATE) > 1) AS n_late,
         min(CAST(sale_ts AS DATE)) AS min_sale_date, max(CAST(sale_ts AS DATE)) AS max_sale_date
  FROM pos_sales_raw GROUP BY 1
)
SELECT r.export_file, r.exported_at, r.n_rows, r.n_null_ids, i.n_distinct_ids, i.n_repeated_ids, r.n_late,
       r.min_sale_date, r.max_sale_date
FROM rows_ r JOIN ids i USING (export_file)
