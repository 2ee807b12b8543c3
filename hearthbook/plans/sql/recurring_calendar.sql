WITH ledger AS (
  SELECT txn_id, user_id, ts, kind, category, account,
         CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount,
         description, member, destination, recurring, frequency
  FROM transactions WHERE ts IS NOT NULL),
steps(frequency, months) AS (VALUES ('Quincenal', 1), ('Mensual', 1), ('Bimensual', 2), ('Trimestral', 3), ('Anual', 12)),
counts AS (SELECT UNNEST(range(0, 700)) AS n),
bills AS (SELECT * FROM ledger WHERE recurring),
due AS (
  SELECT txn_id, CAST(ts AS DATE) + 7 * CAST(n AS INTEGER) AS day FROM bills, counts WHERE frequency = 'Semanal'
  UNION ALL SELECT txn_id, CAST(CAST(ts AS DATE) + to_months(CAST(n * months AS INTEGER)) AS DATE)
  FROM bills JOIN steps USING (frequency), counts
  UNION ALL SELECT txn_id, CAST(CAST(ts AS DATE) + to_months(CAST(n AS INTEGER)) AS DATE) + 15
  FROM bills, counts WHERE frequency = 'Quincenal')
SELECT txn_id, user_id, kind, category, account, description, amount, frequency,
  (SELECT MIN(day) FROM due WHERE due.txn_id = bills.txn_id AND day >= DATE '2024-06-30') AS next_due
FROM bills
