e AS (SELECT *, count(*) OVER (PARTITION BY expense_id) AS id_rows FROM store_expenses)
SELECT expense_id, store_id, 'null_column' AS rule FROM e
WHERE expense_id IS NULL OR store_id IS NULL OR expense_date IS NULL OR expense_type IS NULL OR amount IS NULL
UNION ALL SELECT expense_id, store_id, 'duplicate_expense_id' FROM e WHERE expense_id IS NOT NULL AND id_rows > 1
UNION ALL SELECT expense_id, store_id, 'negative_amount' FROM e WHERE amount < 0
