WITH ledger AS (
  SELECT txn_id, user_id, ts, kind, category, account,
         CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount,
         description, member, destination, recurring, frequency
  FROM transactions WHERE ts IS NOT NULL)
SELECT h.user_id,
  CAST(COALESCE(SUM(CASE WHEN l.kind = 'Ingreso' THEN l.amount END), 0) AS DECIMAL(38,2)) AS income,
  CAST(COALESCE(SUM(CASE WHEN l.kind = 'Gasto' THEN l.amount END), 0) AS DECIMAL(38,2)) AS expense,
  CAST(COALESCE(SUM(CASE WHEN l.kind = 'Ingreso' THEN l.amount END), 0) - COALESCE(SUM(CASE WHEN l.kind = 'Gasto' THEN l.amount END), 0) AS DECIMAL(38,2)) AS net
FROM households h LEFT JOIN ledger l ON l.user_id = h.user_id GROUP BY h.user_id
