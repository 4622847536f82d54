gaps AS (
  SELECT *, CASE WHEN lag(sale_ts) OVER (PARTITION BY store_id ORDER BY sale_ts) IS NULL
                   OR sale_ts - lag(sale_ts) OVER (PARTITION BY store_id ORDER BY sale_ts) > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS starts
  FROM ifact
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY store_id ORDER BY sale_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM gaps
)
SELECT store_id, min(sale_ts) AS session_start, max(sale_ts) AS session_end, count(*) AS n_transactions,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
FROM numbered GROUP BY store_id, session_no
