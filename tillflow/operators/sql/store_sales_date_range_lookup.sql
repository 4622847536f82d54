SELECT transaction_id, store_id, product_id, sku_norm, sale_date, sale_ts, quantity, unit_price, revenue
FROM fact WHERE store_id = 'S000001' AND sale_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
