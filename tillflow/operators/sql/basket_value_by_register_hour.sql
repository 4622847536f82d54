baskets AS (
  SELECT store_id, string_split(transaction_id, '-') AS parts, sum(revenue) AS value, max(sale_ts) AS closed_at
  FROM bfact GROUP BY store_id, transaction_id
)
SELECT store_id, CASE WHEN len(parts) = 4 THEN parts[3] END AS register, hour(closed_at) AS sale_hour,
       count(*) AS n_baskets, sum(value) AS revenue, sum(value)::DOUBLE / count(*) AS avg_basket_value
FROM baskets GROUP BY 1, 2, 3
