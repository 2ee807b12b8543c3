WITH ledger AS (
  SELECT txn_id, user_id, ts, kind, category, account,
         CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount,
         description, member, destination, recurring, frequency
  FROM transactions WHERE ts IS NOT NULL),
sur AS (
  SELECT h.user_id,
    CAST(COALESCE(SUM(CASE WHEN l.recurring AND l.kind = 'Ingreso' THEN l.amount * (CASE l.frequency WHEN 'Semanal' THEN 52 WHEN 'Quincenal' THEN 24 WHEN 'Mensual' THEN 12 WHEN 'Bimensual' THEN 6 WHEN 'Trimestral' THEN 4 WHEN 'Anual' THEN 1 ELSE 0 END) END), 0) AS DOUBLE) / 12.0 AS monthly_income,
    CAST(COALESCE(SUM(CASE WHEN l.recurring AND l.kind = 'Gasto' THEN l.amount * (CASE l.frequency WHEN 'Semanal' THEN 52 WHEN 'Quincenal' THEN 24 WHEN 'Mensual' THEN 12 WHEN 'Bimensual' THEN 6 WHEN 'Trimestral' THEN 4 WHEN 'Anual' THEN 1 ELSE 0 END) END), 0) AS DOUBLE) / 12.0 AS monthly_expense,
    CAST(COALESCE(SUM(CASE WHEN l.recurring AND l.kind = 'Ingreso' THEN l.amount * (CASE l.frequency WHEN 'Semanal' THEN 52 WHEN 'Quincenal' THEN 24 WHEN 'Mensual' THEN 12 WHEN 'Bimensual' THEN 6 WHEN 'Trimestral' THEN 4 WHEN 'Anual' THEN 1 ELSE 0 END) END), 0)
       - COALESCE(SUM(CASE WHEN l.recurring AND l.kind = 'Gasto' THEN l.amount * (CASE l.frequency WHEN 'Semanal' THEN 52 WHEN 'Quincenal' THEN 24 WHEN 'Mensual' THEN 12 WHEN 'Bimensual' THEN 6 WHEN 'Trimestral' THEN 4 WHEN 'Anual' THEN 1 ELSE 0 END) END), 0) AS DOUBLE) / 12.0 AS surplus
  FROM households h LEFT JOIN ledger l ON l.user_id = h.user_id GROUP BY h.user_id)
SELECT * FROM sur
