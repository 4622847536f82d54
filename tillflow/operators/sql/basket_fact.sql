bfact AS (
  SELECT b.transaction_id, b.line_no, b.store_id, d.product_id, b.sku_norm, CAST(b.sale_ts AS DATE) AS sale_date, b.sale_ts,
         b.quantity, b.unit_price, CAST(round(b.quantity * b.unit_price, 2) AS DECIMAL(12,2)) AS revenue
  FROM (
    SELECT *, upper(trim(sku, ' ')) AS sku_norm,
           row_number() OVER (
             PARTITION BY transaction_id, line_no
             ORDER BY sale_ts DESC NULLS FIRST, store_id ASC NULLS LAST, upper(trim(sku, ' ')) ASC NULLS LAST,
                      quantity ASC NULLS LAST, unit_price ASC NULLS LAST) AS rn
    FROM pos_basket_lines WHERE transaction_id IS NOT NULL AND line_no IS NOT NULL
  ) b LEFT JOIN dim d ON d.sku = b.sku_norm
  WHERE b.rn = 1
)
