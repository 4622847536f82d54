shrink AS (
  SELECT CAST(date_trunc('month', expense_date) AS DATE) AS month_start, store_id,
         CAST(sum(amount) AS DECIMAL(22,2)) AS shrink
  FROM store_expenses WHERE lower(trim(expense_type, ' ')) = 'shrink' GROUP BY 1, 2
),
sold AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start, store_id,
         CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
  FROM matched GROUP BY 1, 2
)
SELECT s.month_start, s.store_id, s.shrink, o.revenue,
       CASE WHEN o.revenue > 0 THEN CAST(s.shrink AS DOUBLE) / CAST(o.revenue AS DOUBLE) END AS shrink_ratio
FROM shrink s LEFT JOIN sold o USING (month_start, store_id)
