findings AS (
  SELECT 'invalid_quantity' AS issue_type, sale_ts FROM pos_sales_raw WHERE quantity IS NULL OR quantity <= 0
  UNION ALL
  SELECT 'invalid_unit_price', sale_ts FROM pos_sales_raw WHERE unit_price IS NULL OR unit_price < 0
  UNION ALL
  SELECT 'duplicate_transaction_id_in_export', min(sale_ts)
  FROM pos_sales_raw WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
  UNION ALL
  SELECT 'missing_product_reference', sale_ts
  FROM fact WHERE product_id IS NULL AND sale_date IN (SELECT CAST(sale_ts AS DATE) FROM pos_sales_raw)
)
SELECT CAST(sale_ts AS DATE) AS finding_date, issue_type, count(*) AS n_findings FROM findings GROUP BY 1, 2
