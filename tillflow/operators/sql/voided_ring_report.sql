rings AS (
  SELECT export_file, transaction_id, count(*) AS n_rings,
         count(DISTINCT (store_id, sku, sale_ts, quantity, unit_price)) AS n_distinct_rings,
         arg_min((sale_ts, quantity), (sale_ts IS NULL, coalesce(sale_ts, TIMESTAMP '1900-01-01 00:00:00'), quantity IS NULL, coalesce(quantity, 0), unit_price IS NULL, coalesce(unit_price, 0), store_id IS NULL, coalesce(store_id, ''), sku IS NULL, coalesce(sku, ''))) AS first_ring,
         arg_max((sale_ts, quantity), (sale_ts IS NULL, coalesce(sale_ts, TIMESTAMP '1900-01-01 00:00:00'), quantity IS NULL, coalesce(quantity, 0), unit_price IS NULL, coalesce(unit_price, 0), store_id IS NULL, coalesce(store_id, ''), sku IS NULL, coalesce(sku, ''))) AS last_ring
  FROM pos_sales_raw WHERE transaction_id IS NOT NULL
  GROUP BY export_file, transaction_id
)
SELECT export_file, transaction_id, n_rings, n_distinct_rings,
       first_ring[1] AS first_sale_ts, first_ring[2] AS first_quantity,
       last_ring[1] AS last_sale_ts, last_ring[2] AS last_quantity
FROM rings WHERE n_distinct_rings > 1
