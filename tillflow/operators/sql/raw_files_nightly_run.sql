lines AS (
  SELECT export_file, count(*) AS n_lines, count(*) FILTER (malformed) AS n_malformed FROM export_typed GROUP BY 1
),
batches AS (
  SELECT export_file, count(*) AS n, sum(round(quantity * unit_price, 2)) AS revenue,
         bool_or(store_id IS NULL OR sku IS NULL OR sale_ts IS NULL OR quantity IS NULL OR unit_price IS NULL
                 OR abs(round(quantity::HUGEINT * unit_price, 2)) >= 10000000000) AS unusable
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY export_file, transaction_id
      ORDER BY sale_ts DESC NULLS FIRST, store_id ASC NULLS LAST, upper(trim(sku, ' ')) ASC NULLS LAST,
               quantity ASC NULLS LAST, unit_price ASC NULLS LAST) AS rn
    FROM export_typed WHERE transaction_id IS NOT NULL
  ) WHERE rn = 1 GROUP BY 1
),
statuses AS (
  SELECT f.export_file, coalesce(n_lines, 0) AS n_lines, coalesce(n_malformed, 0) AS n_malformed, b.n, b.revenue,
         CASE WHEN n_malformed > 0 THEN 'malformed' WHEN b.unusable THEN 'unusable' ELSE 'loaded' END AS status
  FROM (SELECT DISTINCT export_file FROM pos_export_lines) f LEFT JOIN lines USING (export_file) LEFT JOIN batches b USING (export_file)
)
SELECT export_file, status, n_lines, n_malformed,
       CASE WHEN status = 'loaded' THEN coalesce(n, 0) ELSE 0 END AS n_transactions,
       CASE WHEN status = 'loaded' THEN coalesce(revenue, 0) ELSE 0 END AS revenue
FROM statuses
