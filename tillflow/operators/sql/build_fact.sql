SELECT transaction_id, store_id, product_id, sku_norm, sale_date, sale_ts, quantity, unit_price, revenue FROM fact
