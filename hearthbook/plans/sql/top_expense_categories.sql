WITH ledger AS (
  SELECT txn_id, user_id, ts, kind, category, account,
         CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount,
         description, member, destination, recurring, frequency
  FROM transactions WHERE ts IS NOT NULL),
t AS (SELECT user_id, category, CAST(SUM(amount) AS DECIMAL(38,2)) AS total FROM ledger
  WHERE kind = 'Gasto' AND category IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY total DESC, category) AS INTEGER) AS rank FROM t)
SELECT user_id, rank, category, total FROM r WHERE rank <= 5
