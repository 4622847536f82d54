SELECT export_file, line_no, transaction_id, store_id, sku, sale_ts, quantity, unit_price FROM export_typed
WHERE export_file NOT IN (SELECT export_file FROM export_typed WHERE malformed)
