WITH ledger AS (
  SELECT user_id, ts, kind, category, CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount
  FROM transactions WHERE ts IS NOT NULL),
spend AS (
  SELECT user_id, CAST(date_trunc('month', ts) AS DATE) AS month, category, CAST(SUM(amount) AS DECIMAL(38,2)) AS total
  FROM ledger WHERE kind = 'Gasto' AND category IS NOT NULL GROUP BY 1, 2, 3)
SELECT s.user_id, s.month, s.category, s.total,
  CAST(COALESCE(p.total, 0) AS DECIMAL(38,2)) AS previous_total,
  CAST(s.total - COALESCE(p.total, 0) AS DECIMAL(38,2)) AS change,
  CASE WHEN COALESCE(p.total, 0) <> 0
    THEN CAST(s.total - COALESCE(p.total, 0) AS DOUBLE) / CAST(p.total AS DOUBLE) * 100.0 END AS change_pct
FROM spend s LEFT JOIN spend p
  ON p.user_id = s.user_id AND p.category = s.category AND p.month = CAST(s.month - INTERVAL 1 MONTH AS DATE)
