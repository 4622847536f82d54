c AS (
  SELECT *, upper(trim(sku, ' ')) AS n,
         count(*) OVER (PARTITION BY product_id) AS id_rows, count(*) OVER (PARTITION BY upper(trim(sku, ' '))) AS sku_rows
  FROM product_catalog
)
SELECT product_id, sku, 'null_column' AS rule FROM c
WHERE product_id IS NULL OR sku IS NULL OR product_name IS NULL OR category IS NULL OR supplier IS NULL OR unit_cost IS NULL
UNION ALL SELECT product_id, sku, 'duplicate_product_id' FROM c WHERE product_id IS NOT NULL AND id_rows > 1
UNION ALL SELECT product_id, sku, 'duplicate_sku' FROM c WHERE n IS NOT NULL AND sku_rows > 1
UNION ALL SELECT product_id, sku, 'negative_unit_cost' FROM c WHERE unit_cost < 0
