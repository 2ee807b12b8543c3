WITH ledger AS (
  SELECT txn_id, user_id, ts, kind, category, account,
         CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount,
         description, member, destination, recurring, frequency
  FROM transactions WHERE ts IS NOT NULL),
t AS (SELECT user_id, category, CAST(SUM(amount) AS DECIMAL(38,2)) AS total FROM ledger
  WHERE kind = 'Gasto' AND category IS NOT NULL GROUP BY 1, 2)
SELECT user_id, category, total, CASE WHEN SUM(total) OVER (PARTITION BY user_id) <> 0
  THEN CAST(total AS DOUBLE) / CAST(SUM(total) OVER (PARTITION BY user_id) AS DOUBLE) * 100.0 END AS share FROM t
