SELECT '00000000-0000-4000-8000-000000000000' AS run_id,
  (SELECT count(*) FROM pos_sales_raw WHERE quantity IS NULL OR quantity <= 0) AS invalid_quantity_rows,
  (SELECT count(*) FROM pos_sales_raw WHERE unit_price IS NULL OR unit_price < 0) AS invalid_unit_price_rows,
  (SELECT count(*) FROM (SELECT transaction_id FROM pos_sales_raw WHERE transaction_id IS NOT NULL
                         GROUP BY transaction_id HAVING count(*) > 1)) AS duplicate_transaction_rows,
  (SELECT count(*) FROM fact WHERE product_id IS NULL
     AND sale_date IN (SELECT CAST(sale_ts AS DATE) FROM pos_sales_raw)) AS missing_product_reference_rows
