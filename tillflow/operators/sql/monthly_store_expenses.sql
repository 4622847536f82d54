SELECT CAST(date_trunc('month', expense_date) AS DATE) AS month_start, store_id,
       CAST(sum(amount) AS DECIMAL(22,2)) AS expenses, count(*) AS n_lines
FROM store_expenses GROUP BY 1, 2
