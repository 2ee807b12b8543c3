WITH ledger AS (
  SELECT txn_id, user_id, ts, kind, category, account,
         CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount,
         description, member, destination, recurring, frequency
  FROM transactions WHERE ts IS NOT NULL),
sums AS (
  SELECT user_id, member, SUM(CASE WHEN kind = 'Ingreso' THEN amount ELSE 0 END) AS income,
    SUM(CASE WHEN kind = 'Gasto' THEN amount ELSE 0 END) AS expense
  FROM ledger WHERE kind IN ('Ingreso', 'Gasto') GROUP BY user_id, member),
totals AS (SELECT user_id, SUM(income) AS income, SUM(expense) AS expense FROM sums GROUP BY user_id)
SELECT s.user_id, s.member, s.income, s.expense,
  CAST(s.income AS DOUBLE) / NULLIF(CAST(t.income AS DOUBLE), 0) * 100 AS income_share,
  CAST(s.expense AS DOUBLE) / NULLIF(CAST(t.expense AS DOUBLE), 0) * 100 AS expense_share
FROM sums s JOIN totals t USING (user_id)
