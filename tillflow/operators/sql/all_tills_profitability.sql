joint AS (
  SELECT store_id, product_id, sale_date, quantity, revenue, 0 AS basket FROM fact
  WHERE transaction_id NOT IN (SELECT transaction_id FROM bfact)
  UNION ALL SELECT store_id, product_id, sale_date, quantity, revenue, 1 FROM bfact
),
sold AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start, store_id, sum(revenue) AS revenue,
         sum(basket * revenue) AS basket_revenue, sum(quantity * unit_cost) AS cogs
  FROM joint JOIN dim USING (product_id) GROUP BY 1, 2
),
booked AS (
  SELECT CAST(date_trunc('month', expense_date) AS DATE) AS month_start, store_id, sum(amount) AS expenses
  FROM store_expenses GROUP BY 1, 2
)
SELECT month_start, store_id, revenue, basket_revenue, cogs, coalesce(expenses, 0) AS expenses,
       revenue - cogs - coalesce(expenses, 0) AS profit
FROM sold LEFT JOIN booked USING (month_start, store_id)
