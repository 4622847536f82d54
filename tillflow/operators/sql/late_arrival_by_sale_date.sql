l AS (
  SELECT CAST(sale_ts AS DATE) AS sale_date,
         CAST(CAST(regexp_extract(export_file, '(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE) - CAST(sale_ts AS DATE) AS INTEGER) AS lag_days
  FROM pos_sales_raw WHERE sale_ts IS NOT NULL
)
SELECT sale_date, count(*) AS n_rows, count(*) FILTER (WHERE lag_days > 1) AS n_late, max(lag_days) AS max_lag_days,
       count(*) FILTER (WHERE lag_days > 1) / count(*) AS late_share
FROM l GROUP BY sale_date
