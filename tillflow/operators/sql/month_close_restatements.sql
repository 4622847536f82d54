closings AS (
  SELECT DISTINCT CAST(date_trunc('month', sale_ts) AS DATE) AS month_start FROM pos_sales_raw WHERE sale_ts IS NOT NULL
),
closed AS (
  SELECT * FROM (
    SELECT c.month_start, p.transaction_id, p.store_id, p.sale_ts, CAST(round(p.quantity * p.unit_price, 2) AS DECIMAL(12,2)) AS revenue,
           row_number() OVER (PARTITION BY c.month_start, p.transaction_id ORDER BY p.exported_at DESC, p.export_file DESC) AS newest
    FROM closings c JOIN inc_per_file p ON p.exported_at < (c.month_start + INTERVAL 1 MONTH + INTERVAL 1 DAY)::TIMESTAMPTZ
  ) WHERE newest = 1 AND CAST(date_trunc('month', sale_ts) AS DATE) = month_start
),
final AS (SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS month_start FROM ifact)
SELECT coalesce(c.store_id, f.store_id) AS store_id, coalesce(c.month_start, f.month_start) AS month_start,
       coalesce(sum(c.revenue), 0) AS closed_revenue, coalesce(sum(f.revenue), 0) AS final_revenue,
       coalesce(sum(f.revenue), 0) - coalesce(sum(c.revenue), 0) AS change,
       count(*) FILTER (c.transaction_id IS NULL) AS n_added, count(*) FILTER (f.transaction_id IS NULL) AS n_dropped,
       count(*) FILTER (c.revenue <> f.revenue) AS n_revalued
FROM closed c FULL JOIN final f
  ON c.transaction_id = f.transaction_id AND c.store_id = f.store_id AND c.month_start = f.month_start
GROUP BY 1, 2
