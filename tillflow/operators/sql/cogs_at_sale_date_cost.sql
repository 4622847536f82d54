costed AS (
  SELECT m.*, d.unit_cost, coalesce(
    (SELECT arg_min(h.unit_cost, (-epoch_us(h.recorded_at), h.unit_cost)) FROM product_cost_history h
     WHERE h.product_id = m.product_id AND h.valid_from = coalesce(
       (SELECT max(valid_from) FROM product_cost_history p WHERE p.product_id = m.product_id AND p.valid_from <= m.sale_date),
       (SELECT min(valid_from) FROM product_cost_history p WHERE p.product_id = m.product_id))),
    d.unit_cost) AS sale_cost
  FROM matched m JOIN dim d USING (product_id)
)
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start, store_id, sum(revenue) AS revenue,
       sum(quantity * sale_cost) AS cogs, sum(quantity * unit_cost) AS current_cogs,
       sum(revenue) - sum(quantity * sale_cost) AS gross_margin, sum(quantity * (sale_cost - unit_cost)) AS cogs_change
FROM costed GROUP BY 1, 2
