SELECT CAST(date_trunc('month', expense_date) AS DATE) AS month_start, store_id, lower(trim(expense_type, ' ')) AS expense_type,
       CAST(sum(amount) AS DECIMAL(22,2)) AS amount, count(*) AS n_lines
FROM store_expenses GROUP BY 1, 2, 3
