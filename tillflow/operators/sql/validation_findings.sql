findings AS (
  SELECT 'invalid_quantity' AS issue_type, transaction_id, store_id, sku, sale_ts, 'quantity <= 0' AS detail
  FROM pos_sales_raw WHERE quantity IS NULL OR quantity <= 0
  UNION ALL
  SELECT 'invalid_unit_price', transaction_id, store_id, sku, sale_ts, 'unit_price < 0'
  FROM pos_sales_raw WHERE unit_price IS NULL OR unit_price < 0
  UNION ALL
  SELECT 'duplicate_transaction_id_in_export', transaction_id, min(store_id), min(sku), min(sale_ts),
         'transaction_id appears multiple times in the same export'
  FROM pos_sales_raw WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
  UNION ALL
  SELECT 'missing_product_reference', transaction_id, store_id, sku_norm, sale_ts, 'SKU not found in dim_product'
  FROM fact WHERE product_id IS NULL AND sale_date IN (SELECT CAST(sale_ts AS DATE) FROM pos_sales_raw)
)
SELECT '00000000-0000-4000-8000-000000000000' AS run_id, TIMESTAMPTZ '2025-07-02 06:00:00+00' AS run_ts,
       issue_type, transaction_id, store_id, sku, sale_ts, detail
FROM findings
