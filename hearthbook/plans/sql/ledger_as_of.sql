WITH ledger AS (
  SELECT user_id, ts, kind, account, destination, COALESCE(amount, 0) AS amount
  FROM transactions WHERE ts IS NOT NULL),
acc AS (
  SELECT user_id, name, account_type, COALESCE(opening_balance, 0) AS opening
  FROM accounts WHERE user_id IN (SELECT user_id FROM households)
  UNION ALL
  SELECT user_id, 'Efectivo', 'Efectivo', 0 FROM households WHERE user_id NOT IN (SELECT user_id FROM accounts)),
months AS (
  SELECT user_id, last_day(CAST(UNNEST(generate_series(date_trunc('month', MIN(ts)), TIMESTAMP '2024-05-01', INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM ledger GROUP BY user_id),
legs AS (
  SELECT user_id, account AS name, CAST(ts AS DATE) AS day, CASE WHEN kind = 'Ingreso' THEN amount ELSE -amount END AS flow
  FROM ledger WHERE kind IN ('Ingreso', 'Gasto', 'Transferencia')
  UNION ALL
  SELECT user_id, destination, CAST(ts AS DATE), amount FROM ledger WHERE kind = 'Transferencia')
SELECT acc.user_id, m.month_end, acc.name, acc.account_type,
       CAST(acc.opening + COALESCE((SELECT SUM(flow) FROM legs
         WHERE legs.user_id = acc.user_id AND legs.name = acc.name AND legs.day <= m.month_end), 0) AS DECIMAL(38,2)) AS balance
FROM acc JOIN months m ON m.user_id = acc.user_id
