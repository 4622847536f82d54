daily AS (SELECT store_id, sale_date, sum(revenue) AS revenue FROM fact GROUP BY 1, 2),
scored AS (
  SELECT store_id, sale_date, revenue,
         count(*) OVER w AS n_base,
         avg(CAST(revenue AS DOUBLE)) OVER w AS baseline_mean,
         stddev_samp(CAST(revenue AS DOUBLE)) OVER w AS baseline_stddev
  FROM daily
  WINDOW w AS (PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT store_id, sale_date, CAST(revenue AS DECIMAL(22,2)) AS revenue, baseline_mean, baseline_stddev,
       (CAST(revenue AS DOUBLE) - baseline_mean) / baseline_stddev AS z_score
FROM scored
WHERE n_base >= 7 AND baseline_stddev > 0 AND abs((CAST(revenue AS DOUBLE) - baseline_mean) / baseline_stddev) > 3
