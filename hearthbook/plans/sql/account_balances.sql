WITH ledger AS (
  SELECT txn_id, user_id, ts, kind, category, account,
         CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount,
         description, member, destination, recurring, frequency
  FROM transactions WHERE ts IS NOT NULL),
acc AS (
  SELECT a.user_id, a.name, a.account_type, CAST(COALESCE(a.opening_balance, 0) AS DECIMAL(38,2)) AS opening_balance
  FROM accounts a WHERE a.user_id IN (SELECT user_id FROM households)
  UNION ALL
  SELECT h.user_id, 'Efectivo', 'Efectivo', CAST(0 AS DECIMAL(38,2))
  FROM households h WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = h.user_id)),
bal AS (
  SELECT acc.user_id, acc.name, acc.account_type, acc.opening_balance,
         CAST(acc.opening_balance + COALESCE((
           SELECT SUM(CASE WHEN l.kind = 'Ingreso' AND l.account = acc.name THEN l.amount ELSE 0 END)
                - SUM(CASE WHEN l.kind IN ('Gasto', 'Transferencia') AND l.account = acc.name THEN l.amount ELSE 0 END)
                + SUM(CASE WHEN l.kind = 'Transferencia' AND l.destination = acc.name THEN l.amount ELSE 0 END)
           FROM ledger l WHERE l.user_id = acc.user_id), 0) AS DECIMAL(38,2)) AS balance
  FROM acc)
SELECT * FROM bal
