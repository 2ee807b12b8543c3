WITH ledger AS (
  SELECT txn_id, user_id, ts, kind, category, account,
         CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount,
         description, member, destination, recurring, frequency
  FROM transactions WHERE ts IS NOT NULL),
gp AS (
  SELECT g.user_id, g.name, CAST(COALESCE(g.target_amount, 0) AS DECIMAL(38,2)) AS target_amount,
         CAST(COALESCE((SELECT SUM(l.amount) FROM ledger l WHERE l.user_id = g.user_id
                         AND l.kind = 'Transferencia' AND l.destination = g.name), 0) AS DECIMAL(38,2)) AS contributed,
         g.target_date, g.contributed AS stored
  FROM goals g)
SELECT user_id, name, CAST(COALESCE(stored, 0) AS DECIMAL(38,2)) AS stored,
  contributed AS recomputed, CAST(COALESCE(stored, 0) - contributed AS DECIMAL(38,2)) AS drift
FROM gp WHERE COALESCE(stored, 0) <> contributed
