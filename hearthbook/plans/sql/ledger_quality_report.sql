WITH acc AS (
  SELECT a.user_id, a.name, a.account_type, CAST(COALESCE(a.opening_balance, 0) AS DECIMAL(38,2)) AS opening_balance
  FROM accounts a WHERE a.user_id IN (SELECT user_id FROM households)
  UNION ALL
  SELECT h.user_id, 'Efectivo', 'Efectivo', CAST(0 AS DECIMAL(38,2))
  FROM households h WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = h.user_id)),
dup AS (SELECT user_id, SUM(c - 1) AS repeats FROM (SELECT user_id, COUNT(*) AS c FROM transactions
  GROUP BY user_id, ts, kind, category, account, amount, description, member, destination, recurring, frequency) GROUP BY user_id)
SELECT h.user_id, COUNT(t.user_id) AS rows, COUNT(t.user_id) FILTER (WHERE t.ts IS NULL) AS null_ts,
  COUNT(t.user_id) FILTER (WHERE t.amount IS NULL) AS null_amount,
  COUNT(t.user_id) FILTER (WHERE t.kind NOT IN ('Ingreso', 'Gasto', 'Transferencia')) AS odd_kind,
  COUNT(t.user_id) FILTER (WHERE t.kind IN ('Ingreso', 'Gasto') AND t.category IS NULL) AS null_category,
  COUNT(t.user_id) FILTER (WHERE t.account IS NULL OR NOT EXISTS (SELECT 1 FROM acc WHERE acc.user_id = t.user_id AND acc.name = t.account)) AS unlisted_account,
  COUNT(t.user_id) FILTER (WHERE CAST(t.ts AS DATE) > DATE '2024-06-30') AS future,
  COALESCE(ANY_VALUE(dup.repeats), 0) AS repeats
FROM households h LEFT JOIN transactions t ON t.user_id = h.user_id LEFT JOIN dup ON dup.user_id = h.user_id GROUP BY h.user_id
