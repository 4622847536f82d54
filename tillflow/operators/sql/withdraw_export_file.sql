rest AS (
  SELECT r.*, d.product_id, CAST(r.sale_ts AS DATE) AS sale_date, CAST(round(r.quantity * r.unit_price, 2) AS DECIMAL(12,2)) AS revenue
  FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY exported_at DESC, export_file DESC) AS newest
    FROM inc_per_file WHERE export_file <> 'pos_2025-03-15.csv'
  ) r LEFT JOIN dim d ON d.sku = r.sku_norm
  WHERE newest = 1
)
SELECT o.transaction_id, CASE WHEN n.transaction_id IS NULL THEN 'removed' ELSE 'reverted' END AS change,
       o.sale_date AS old_sale_date, n.sale_date AS new_sale_date, o.quantity AS old_quantity, n.quantity AS new_quantity,
       o.revenue AS old_revenue, n.revenue AS new_revenue
FROM ifact o LEFT JOIN rest n ON n.transaction_id = o.transaction_id
WHERE n.transaction_id IS NULL
   OR (o.store_id, o.sku_norm, o.sale_ts, o.quantity, o.unit_price) <> (n.store_id, n.sku_norm, n.sale_ts, n.quantity, n.unit_price)
