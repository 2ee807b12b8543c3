WITH ledger AS (
  SELECT txn_id, user_id, ts, kind, category, account,
         CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount,
         description, member, destination, recurring, frequency
  FROM transactions WHERE ts IS NOT NULL)
SELECT txn_id, user_id, kind, category, frequency, amount,
  CAST(amount * (CASE frequency WHEN 'Semanal' THEN 52 WHEN 'Quincenal' THEN 24 WHEN 'Mensual' THEN 12 WHEN 'Bimensual' THEN 6 WHEN 'Trimestral' THEN 4 WHEN 'Anual' THEN 1 ELSE 0 END) AS DOUBLE) / 12.0 AS monthly_amount FROM ledger WHERE recurring
