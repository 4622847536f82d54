newest AS (
  SELECT export_file FROM pos_sales_raw GROUP BY export_file
  ORDER BY max(exported_at) DESC, export_file DESC LIMIT 1
)
SELECT transaction_id, store_id, sku, sale_ts, quantity, unit_price, export_file, exported_at
FROM pos_sales_raw WHERE export_file = (SELECT export_file FROM newest)
