lines AS (
  SELECT * FROM (
    SELECT transaction_id, 1 AS line_no, store_id, product_id, sale_ts, quantity, unit_price, revenue FROM fact
    WHERE transaction_id NOT IN (SELECT transaction_id FROM bfact)
    UNION ALL SELECT transaction_id, line_no, store_id, product_id, sale_ts, quantity, unit_price, revenue FROM bfact
  ) WHERE product_id IS NOT NULL
),
returned AS (
  SELECT r.transaction_id, r.line_no, r.store_id, r.product_id, r.sale_ts, -r.quantity AS units, -r.revenue AS refund,
         max(s.sale_ts) AS last_sale_ts
  FROM lines r LEFT JOIN lines s
    ON s.store_id = r.store_id AND s.product_id = r.product_id AND s.sale_ts <= r.sale_ts AND s.quantity > 0 AND s.unit_price >= 0
  WHERE r.quantity < 0 GROUP BY ALL
)
SELECT * FROM returned
WHERE (last_sale_ts IS NULL OR last_sale_ts + INTERVAL 720 HOUR < sale_ts)
  AND sale_ts >= (SELECT min(sale_ts) FROM lines) + INTERVAL 720 HOUR
