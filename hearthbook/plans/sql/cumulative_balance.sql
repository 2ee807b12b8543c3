WITH ledger AS (
  SELECT txn_id, user_id, ts, kind, category, account,
         CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount,
         description, member, destination, recurring, frequency
  FROM transactions WHERE ts IS NOT NULL),
daily AS (
  SELECT user_id, CAST(ts AS DATE) AS day,
    CAST(COALESCE(SUM(CASE WHEN kind = 'Ingreso' THEN amount END), 0) AS DECIMAL(38,2)) AS income,
    CAST(COALESCE(SUM(CASE WHEN kind = 'Gasto' THEN amount END), 0) AS DECIMAL(38,2)) AS expense
  FROM ledger WHERE kind IN ('Ingreso', 'Gasto') GROUP BY 1, 2)
SELECT user_id, day, CAST(income - expense AS DECIMAL(38,2)) AS net,
  CAST(SUM(income - expense) OVER (PARTITION BY user_id ORDER BY day) AS DECIMAL(38,2)) AS cumulative FROM daily
