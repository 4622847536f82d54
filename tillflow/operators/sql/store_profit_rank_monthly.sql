ms AS (
  SELECT CAST(date_trunc('month', m.sale_date) AS DATE) AS month_start, m.store_id,
         sum(m.revenue) AS revenue, sum(m.quantity * d.unit_cost) AS cogs
  FROM matched m JOIN dim d USING (product_id) GROUP BY 1, 2
),
me AS (
  SELECT CAST(date_trunc('month', expense_date) AS DATE) AS month_start, store_id, sum(amount) AS expenses
  FROM store_expenses GROUP BY 1, 2
),
mp AS (
  SELECT ms.month_start, ms.store_id,
         CAST(round(ms.revenue - ms.cogs - coalesce(me.expenses, 0), 2) AS DECIMAL(14,2)) AS profit
  FROM ms LEFT JOIN me ON ms.month_start = me.month_start AND ms.store_id = me.store_id
)
SELECT month_start, store_id, profit,
       CAST(rank() OVER (PARTITION BY month_start ORDER BY profit DESC) AS INTEGER) AS profit_rank,
       count(*) OVER (PARTITION BY month_start) AS n_stores
FROM mp
