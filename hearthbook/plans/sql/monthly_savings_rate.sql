WITH ledger AS (
  SELECT user_id, ts, kind, CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount
  FROM transactions WHERE ts IS NOT NULL),
m AS (
  SELECT user_id, CAST(date_trunc('month', ts) AS DATE) AS month,
    CAST(COALESCE(SUM(CASE WHEN kind = 'Ingreso' THEN amount END), 0) AS DECIMAL(38,2)) AS income,
    CAST(COALESCE(SUM(CASE WHEN kind = 'Gasto' THEN amount END), 0) AS DECIMAL(38,2)) AS expense
  FROM ledger WHERE kind IN ('Ingreso', 'Gasto') GROUP BY 1, 2)
SELECT user_id, month, income, expense, CAST(income - expense AS DECIMAL(38,2)) AS savings,
  CASE WHEN income <> 0 THEN CAST(income - expense AS DOUBLE) / CAST(income AS DOUBLE) * 100.0 END AS savings_rate
FROM m
