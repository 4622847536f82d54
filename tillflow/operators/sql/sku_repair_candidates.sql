u AS (
  SELECT sku_norm, count(*) AS n_transactions, regexp_replace(upper(sku_norm), '[^A-Z0-9]', '', 'g') AS k
  FROM fact WHERE product_id IS NULL GROUP BY sku_norm
),
c AS (SELECT product_id, sku AS catalog_sku, regexp_replace(upper(sku), '[^A-Z0-9]', '', 'g') AS k FROM dim)
SELECT u.sku_norm, c.product_id, c.catalog_sku, u.n_transactions
FROM u JOIN c ON u.k = c.k WHERE u.k <> ''
