export_data_lines AS (
  SELECT export_file, line_no, line, regexp_full_match(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$') AS ok
  FROM pos_export_lines WHERE line_no > 1 AND line <> ''
),
export_fields AS (
  SELECT export_file, line_no, line, ok,
         CASE WHEN ok THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 1) END AS raw_transaction_id,
         CASE WHEN ok THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 2) END AS raw_store_id,
         CASE WHEN ok THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 3) END AS raw_sku,
         CASE WHEN ok THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 4) END AS raw_sale_ts,
         CASE WHEN ok THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 5) END AS raw_quantity,
         CASE WHEN ok THEN regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 6) END AS raw_unit_price
  FROM export_data_lines
),
export_texts AS (
  SELECT export_file, line_no, line, ok,
         CASE WHEN raw_transaction_id = '' THEN NULL WHEN raw_transaction_id LIKE '"%' THEN replace(substring(raw_transaction_id, 2, length(raw_transaction_id) - 2), '""', '"') ELSE raw_transaction_id END AS t_transaction_id,
         CASE WHEN raw_store_id = '' THEN NULL WHEN raw_store_id LIKE '"%' THEN replace(substring(raw_store_id, 2, length(raw_store_id) - 2), '""', '"') ELSE raw_store_id END AS t_store_id,
         CASE WHEN raw_sku = '' THEN NULL WHEN raw_sku LIKE '"%' THEN replace(substring(raw_sku, 2, length(raw_sku) - 2), '""', '"') ELSE raw_sku END AS t_sku,
         CASE WHEN raw_sale_ts = '' THEN NULL WHEN raw_sale_ts LIKE '"%' THEN replace(substring(raw_sale_ts, 2, length(raw_sale_ts) - 2), '""', '"') ELSE raw_sale_ts END AS t_sale_ts,
         CASE WHEN raw_quantity = '' THEN NULL WHEN raw_quantity LIKE '"%' THEN replace(substring(raw_quantity, 2, length(raw_quantity) - 2), '""', '"') ELSE raw_quantity END AS t_quantity,
         CASE WHEN raw_unit_price = '' THEN NULL WHEN raw_unit_price LIKE '"%' THEN replace(substring(raw_unit_price, 2, length(raw_unit_price) - 2), '""', '"') ELSE raw_unit_price END AS t_unit_price
  FROM export_fields
),
export_typed AS (
  SELECT export_file, line_no, line,
         t_transaction_id AS transaction_id, t_store_id AS store_id, t_sku AS sku,
         TRY_CAST(t_sale_ts AS TIMESTAMP) AS sale_ts,
         TRY_CAST(trim(t_quantity) AS INTEGER) AS quantity,
         TRY_CAST(trim(t_unit_price) AS DECIMAL(10,2)) AS unit_price,
         NOT ok
         OR (t_quantity IS NOT NULL AND (NOT regexp_full_match(t_quantity, ' *[+-]?[0-9]+ *')
                                         OR TRY_CAST(trim(t_quantity) AS INTEGER) IS NULL))
         OR (t_unit_price IS NOT NULL AND (NOT regexp_full_match(t_unit_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
                                           OR TRY_CAST(trim(t_unit_price) AS DECIMAL(10,2)) IS NULL))
         OR (t_sale_ts IS NOT NULL AND (NOT regexp_full_match(t_sale_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                                        OR TRY_CAST(t_sale_ts AS TIMESTAMP) IS NULL)) AS malformed
  FROM export_texts
)
