WITH ledger AS (
  SELECT txn_id, user_id, ts, kind, category, account,
         CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount,
         description, member, destination, recurring, frequency
  FROM transactions WHERE ts IS NOT NULL)
SELECT user_id, member, category, CAST(SUM(amount) AS DECIMAL(38,2)) AS total, COUNT(*) AS count
FROM ledger WHERE kind = 'Gasto' AND category IS NOT NULL GROUP BY 1, 2, 3
