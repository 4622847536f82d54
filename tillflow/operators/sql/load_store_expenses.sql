SELECT expense_id, store_id, expense_date, expense_type, amount FROM store_expenses
