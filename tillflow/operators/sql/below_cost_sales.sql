SELECT m.transaction_id, m.store_id, m.product_id, m.sale_date, m.quantity, m.unit_price, d.unit_cost,
       CAST((d.unit_cost - m.unit_price) * m.quantity AS DECIMAL(22,2)) AS shortfall
FROM matched m JOIN dim d USING (product_id)
WHERE m.quantity > 0 AND m.unit_price < d.unit_cost
