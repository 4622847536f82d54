SELECT product_id, sku, product_name, category, supplier, unit_cost FROM dim
