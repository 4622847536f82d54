amounts AS (
  SELECT CAST(date_trunc('month', expense_date) AS DATE) AS month_start, store_id, lower(trim(expense_type, ' ')) AS expense_type,
         sum(amount) AS amount
  FROM store_expenses GROUP BY 1, 2, 3
),
usual AS (
  SELECT expense_type, sum(amount)::DOUBLE / (SELECT sum(amount) FROM amounts)::DOUBLE AS usual_share FROM amounts GROUP BY 1
),
months AS (SELECT month_start, store_id, sum(amount) AS total FROM amounts GROUP BY 1, 2 HAVING sum(amount) > 0),
grid AS (
  SELECT m.month_start, m.store_id, u.expense_type, coalesce(a.amount, 0) AS amount,
         coalesce(a.amount, 0)::DOUBLE / m.total::DOUBLE AS share, u.usual_share
  FROM months m CROSS JOIN usual u LEFT JOIN amounts a
    ON a.month_start = m.month_start AND a.store_id = m.store_id AND a.expense_type = u.expense_type
),
distances AS (
  SELECT month_start, store_id, sum(abs(share - usual_share)) / 2 AS mix_distance FROM grid GROUP BY 1, 2
)
SELECT month_start, store_id, expense_type, amount, share, usual_share, mix_distance
FROM grid JOIN distances USING (month_start, store_id)
WHERE mix_distance > (SELECT avg(mix_distance) + 2 * stddev_samp(mix_distance) FROM distances)
