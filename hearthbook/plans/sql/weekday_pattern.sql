WITH ledger AS (
  SELECT txn_id, user_id, ts, kind, category, account,
         CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount,
         description, member, destination, recurring, frequency
  FROM transactions WHERE ts IS NOT NULL)
SELECT user_id, CAST(isodow(CAST(ts AS DATE)) AS INTEGER) AS weekday_no,
  ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(CAST(ts AS DATE))] AS label,
  CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS mean_expense FROM ledger WHERE kind = 'Gasto' GROUP BY 1, 2, 3
