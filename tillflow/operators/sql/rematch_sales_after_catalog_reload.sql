rematched AS (
  SELECT f.*, coalesce(f.product_id, n.product_id) AS new_id
  FROM fact f LEFT JOIN product_catalog_next n ON upper(trim(n.sku, ' ')) = f.sku_norm
)
SELECT CAST(date_trunc('month', r.sale_date) AS DATE) AS month_start, r.store_id,
       count(*) FILTER (r.product_id IS NULL) AS n_newly_matched,
       coalesce(sum(r.revenue) FILTER (r.product_id IS NOT NULL), 0) AS old_revenue, sum(r.revenue) AS new_revenue,
       coalesce(sum(r.quantity * o.unit_cost) FILTER (r.product_id IS NOT NULL), 0) AS old_cogs,
       sum(r.quantity * coalesce(n.unit_cost, o.unit_cost)) AS new_cogs
FROM rematched r LEFT JOIN dim o ON o.product_id = r.new_id LEFT JOIN product_catalog_next n ON n.product_id = r.new_id
WHERE r.new_id IS NOT NULL GROUP BY 1, 2
