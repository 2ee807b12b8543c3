WITH ledger AS (
  SELECT txn_id, user_id, ts, kind, category, account,
         CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount,
         description, member, destination, recurring, frequency
  FROM transactions WHERE ts IS NOT NULL)
SELECT user_id, CAST(date_trunc('month', ts) AS DATE) AS month,
  CAST(COALESCE(SUM(CASE WHEN kind = 'Ingreso' THEN amount END), 0) AS DECIMAL(38,2)) AS income,
  CAST(COALESCE(SUM(CASE WHEN kind = 'Gasto' THEN amount END), 0) AS DECIMAL(38,2)) AS expense,
  CAST(COALESCE(SUM(CASE WHEN kind = 'Ingreso' THEN amount END), 0) - COALESCE(SUM(CASE WHEN kind = 'Gasto' THEN amount END), 0) AS DECIMAL(38,2)) AS net
FROM ledger WHERE kind IN ('Ingreso', 'Gasto') GROUP BY 1, 2
