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
SELECT user_id, name, contributed, target_amount,
  CASE WHEN target_amount = 0 THEN 0.0 ELSE CAST(contributed AS DOUBLE) / CAST(target_amount AS DOUBLE) * 100.0 END AS percent,
  LEAST(CASE WHEN target_amount = 0 THEN 0.0 ELSE CAST(contributed AS DOUBLE) / CAST(target_amount AS DOUBLE) * 100.0 END, 100.0) AS percent_capped,
  CAST(COALESCE(GREATEST(date_diff('day', DATE '2024-06-30', target_date), 0), 0) AS INTEGER) AS days_left,
  CAST(contributed - CASE WHEN target_amount <= 0 THEN 1 ELSE target_amount END AS DECIMAL(38,2)) AS gap
FROM gp
