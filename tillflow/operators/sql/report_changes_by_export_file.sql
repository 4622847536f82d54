versions AS (
  SELECT *, lead(export_file) OVER (PARTITION BY transaction_id ORDER BY exported_at, export_file) AS next_file FROM inc_per_file
),
entries AS (
  SELECT export_file AS file, 1 AS sign, * FROM versions
  UNION ALL SELECT next_file, -1, * FROM versions WHERE next_file IS NOT NULL
)
SELECT e.file AS export_file, CAST(date_trunc('month', e.sale_ts) AS DATE) AS month_start, e.store_id,
       count(*) FILTER (sign = 1) AS n_written, count(*) FILTER (sign = -1) AS n_overwritten,
       sum(sign * round(e.quantity * e.unit_price, 2)) AS revenue_change, sum(sign * e.quantity * d.unit_cost) AS cogs_change
FROM entries e JOIN dim d ON d.sku = e.sku_norm GROUP BY 1, 2, 3
