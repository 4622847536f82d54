SELECT transaction_id, store_id, sku, sale_ts, quantity, unit_price, export_file
FROM deduped
WHERE store_id IS NULL OR sku IS NULL OR sale_ts IS NULL OR quantity IS NULL OR unit_price IS NULL
