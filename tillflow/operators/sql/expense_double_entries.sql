SELECT store_id, expense_date, lower(trim(expense_type, ' ')) AS expense_type, amount, count(*) AS n_lines,
       list_sort(list(expense_id)) AS expense_ids,
       CAST(amount * (count(*) - 1) AS DECIMAL(22,2)) AS excess_amount
FROM store_expenses GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
