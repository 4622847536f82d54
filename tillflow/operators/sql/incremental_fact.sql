inc_per_file AS (
  SELECT * FROM (
    SELECT *, upper(trim(sku, ' ')) AS sku_norm,
           row_number() OVER (
             PARTITION BY transaction_id, export_file
             ORDER BY sale_ts DESC NULLS FIRST, store_id ASC NULLS LAST, upper(trim(sku, ' ')) ASC NULLS LAST,
                      quantity ASC NULLS LAST, unit_price ASC NULLS LAST) AS rn
    FROM pos_sales_raw WHERE transaction_id IS NOT NULL
  ) WHERE rn = 1
),
inc_last_loaded AS (
  SELECT * FROM (
    SELECT * EXCLUDE (rn),
           row_number() OVER (PARTITION BY transaction_id ORDER BY exported_at DESC, export_file DESC) AS rn
    FROM inc_per_file
  ) WHERE rn = 1
),
ifact AS (
  SELECT r.transaction_id, r.store_id, d.product_id, r.sku_norm, CAST(r.sale_ts AS DATE) AS sale_date, r.sale_ts,
       r.quantity, r.unit_price, CAST(round(r.quantity * r.unit_price, 2) AS DECIMAL(12,2)) AS revenue
FROM inc_last_loaded r LEFT JOIN dim d ON d.sku = r.sku_norm
)
