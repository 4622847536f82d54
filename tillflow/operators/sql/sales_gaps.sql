daily AS (SELECT DISTINCT product_id, store_id, sale_date FROM matched),
nx AS (
  SELECT product_id, store_id, sale_date AS gap_start,
         lead(sale_date) OVER (PARTITION BY product_id, store_id ORDER BY sale_date) AS gap_end
  FROM daily
)
SELECT product_id, store_id, gap_start, gap_end, CAST(gap_end - gap_start AS INTEGER) AS gap_days
FROM nx WHERE gap_end - gap_start >= 14
