costed AS (
  SELECT m.*, d.unit_cost, coalesce(
    (SELECT arg_min(h.unit_cost, (-epoch_us(h.recorded_at), h.unit_cost)) FROM product_cost_history h
     WHERE h.product_id = m.product_id AND h.valid_from = coalesce(
       (SELECT max(valid_from) FROM product_cost_history p WHERE p.product_id = m.product_id AND p.valid_from <= m.sale_date),
       (SELECT min(valid_from) FROM product_cost_history p WHERE p.product_id = m.product_id))),
    d.unit_cost) AS sale_cost
  FROM matched m JOIN dim d USING (product_id)
),
months AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start, store_id, product_id, CAST(sum(quantity) AS HUGEINT) AS units,
         CAST(sum(revenue) * 100 AS HUGEINT) AS revenue, CAST(sum(quantity * sale_cost) * 100 AS HUGEINT) AS cost
  FROM costed GROUP BY 1, 2, 3
),
pairs AS (
  SELECT coalesce(n.month_start, CAST(p.month_start + INTERVAL 1 MONTH AS DATE)) AS month_start,
         coalesce(n.store_id, p.store_id) AS store_id, coalesce(n.units > 0 AND p.units > 0, false) AS in_both,
         coalesce(n.revenue - n.cost, 0) AS margin, coalesce(p.revenue - p.cost, 0) AS previous, p.units AS per,
         n.revenue * p.units - n.units * p.revenue AS price, n.units * p.cost - n.cost * p.units AS cost
  FROM months n FULL JOIN months p
    ON n.store_id = p.store_id AND n.product_id = p.product_id AND n.month_start = p.month_start + INTERVAL 1 MONTH
),
effects AS (
  SELECT *, CASE WHEN in_both THEN sign(price) * ((2 * abs(price) + per) // (2 * per)) ELSE 0 END AS price_effect,
         CASE WHEN in_both THEN sign(cost) * ((2 * abs(cost) + per) // (2 * per)) ELSE 0 END AS cost_effect
  FROM pairs
)
SELECT month_start, store_id,
       CAST(sum(previous) * 0.01 AS DECIMAL(24,2)) AS previous_margin,
       CAST(sum(margin) * 0.01 AS DECIMAL(24,2)) AS margin,
       CAST(sum(price_effect) * 0.01 AS DECIMAL(24,2)) AS price_effect,
       CAST(sum(cost_effect) * 0.01 AS DECIMAL(24,2)) AS cost_effect,
       CAST(sum(CASE WHEN in_both THEN margin - previous - price_effect - cost_effect ELSE 0 END) * 0.01 AS DECIMAL(24,2)) AS volume_effect,
       CAST(sum(CASE WHEN in_both THEN 0 ELSE margin - previous END) * 0.01 AS DECIMAL(24,2)) AS range_effect
FROM effects e
WHERE EXISTS (SELECT 1 FROM months m WHERE m.store_id = e.store_id AND m.month_start = e.month_start)
  AND EXISTS (SELECT 1 FROM months m WHERE m.store_id = e.store_id AND m.month_start + INTERVAL 1 MONTH = e.month_start)
GROUP BY 1, 2
