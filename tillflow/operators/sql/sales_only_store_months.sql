ms AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start, store_id,
         CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue, count(*) AS n_transactions
  FROM matched GROUP BY 1, 2
)
SELECT ms.* FROM ms
WHERE NOT EXISTS (
  SELECT 1 FROM store_expenses e
  WHERE CAST(date_trunc('month', e.expense_date) AS DATE) = ms.month_start AND e.store_id = ms.store_id)
