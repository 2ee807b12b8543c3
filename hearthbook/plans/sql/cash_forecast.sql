WITH ledger AS (
  SELECT txn_id, user_id, ts, kind, category, account,
         CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount,
         description, member, destination, recurring, frequency
  FROM transactions WHERE ts IS NOT NULL AND CAST(ts AS DATE) <= DATE '2024-06-30'),
steps(frequency, months) AS (VALUES ('Quincenal', 1), ('Mensual', 1), ('Bimensual', 2), ('Trimestral', 3), ('Anual', 12)),
counts AS (SELECT UNNEST(range(0, 700)) AS n),
acc AS (
  SELECT a.user_id, a.name, COALESCE(a.opening_balance, 0) AS opening_balance
  FROM accounts a WHERE a.user_id IN (SELECT user_id FROM households)
  UNION ALL
  SELECT h.user_id, 'Efectivo', 0
  FROM households h WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = h.user_id)),
bills AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, kind, category, account, member, description, frequency
                               ORDER BY ts DESC, txn_id DESC) AS age
  FROM ledger l WHERE recurring AND kind IN ('Ingreso', 'Gasto')
    AND EXISTS (SELECT 1 FROM acc WHERE acc.user_id = l.user_id AND acc.name = l.account)),
latest AS (SELECT * FROM bills WHERE age = 1),
due AS (
  SELECT user_id, kind, amount, CAST(ts AS DATE) + 7 * CAST(n AS INTEGER) AS day FROM latest, counts WHERE frequency = 'Semanal'
  UNION ALL SELECT user_id, kind, amount, CAST(CAST(ts AS DATE) + to_months(CAST(n * months AS INTEGER)) AS DATE)
  FROM latest JOIN steps USING (frequency), counts
  UNION ALL SELECT user_id, kind, amount, CAST(CAST(ts AS DATE) + to_months(CAST(n AS INTEGER)) AS DATE) + 15
  FROM latest, counts WHERE frequency = 'Quincenal'),
days AS (
  SELECT user_id, day, SUM(CASE WHEN kind = 'Ingreso' THEN amount ELSE 0 END) AS income,
    SUM(CASE WHEN kind = 'Gasto' THEN amount ELSE 0 END) AS expense
  FROM due WHERE day BETWEEN DATE '2024-07-01' AND DATE '2024-09-28' GROUP BY user_id, day),
flows AS (
  SELECT user_id, account AS name, CASE WHEN kind = 'Ingreso' THEN amount ELSE -amount END AS flow
  FROM ledger WHERE kind IN ('Ingreso', 'Gasto', 'Transferencia')
  UNION ALL SELECT user_id, destination, amount FROM ledger WHERE kind = 'Transferencia'),
now AS (
  SELECT user_id, SUM(opening_balance + COALESCE((
    SELECT SUM(flow) FROM flows f WHERE f.user_id = acc.user_id AND f.name = acc.name), 0)) AS total
  FROM acc GROUP BY user_id)
SELECT d.user_id, d.day, d.income, d.expense,
  now.total + SUM(d.income - d.expense) OVER (PARTITION BY d.user_id ORDER BY d.day) AS balance
FROM days d JOIN now USING (user_id)
