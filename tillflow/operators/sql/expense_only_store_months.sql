me AS (
  SELECT CAST(date_trunc('month', expense_date) AS DATE) AS month_start, store_id, CAST(sum(amount) AS DECIMAL(22,2)) AS expenses
  FROM store_expenses GROUP BY 1, 2
)
SELECT me.month_start, me.store_id, me.expenses FROM me
WHERE NOT EXISTS (
  SELECT 1 FROM matched m
  WHERE CAST(date_trunc('month', m.sale_date) AS DATE) = me.month_start AND m.store_id = me.store_id)
