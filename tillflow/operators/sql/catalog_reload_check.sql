next_dim AS (
  SELECT product_id, upper(trim(sku, ' ')) AS sku, product_name, category, supplier, unit_cost FROM product_catalog_next
)
SELECT coalesce(o.product_id, n.product_id) AS product_id,
       CASE WHEN n.product_id IS NULL THEN 'removed' WHEN o.product_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.sku AS old_sku, n.sku AS new_sku, o.unit_cost AS old_unit_cost, n.unit_cost AS new_unit_cost,
       (SELECT count(*) FROM fact f WHERE f.product_id = coalesce(o.product_id, n.product_id)) AS n_fact_rows,
       (SELECT count(*) FROM fact f WHERE f.product_id IS NULL AND f.sku_norm = n.sku) AS n_newly_matched,
       n.product_id IS NULL AND EXISTS (SELECT 1 FROM fact f WHERE f.product_id = o.product_id) AS breaks_reference
FROM dim o FULL JOIN next_dim n ON o.product_id = n.product_id
WHERE o.product_id IS NULL OR n.product_id IS NULL
   OR (o.sku, o.product_name, o.category, o.supplier, o.unit_cost) <> (n.sku, n.product_name, n.category, n.supplier, n.unit_cost)
