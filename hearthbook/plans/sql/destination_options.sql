WITH acc AS (
  SELECT a.user_id, a.name, a.account_type, CAST(COALESCE(a.opening_balance, 0) AS DECIMAL(38,2)) AS opening_balance
  FROM accounts a WHERE a.user_id IN (SELECT user_id FROM households)
  UNION ALL
  SELECT h.user_id, 'Efectivo', 'Efectivo', CAST(0 AS DECIMAL(38,2))
  FROM households h WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = h.user_id)),
n AS (SELECT user_id, name FROM acc UNION SELECT user_id, name FROM goals WHERE user_id IN (SELECT user_id FROM households)
  UNION SELECT user_id, 'N/A' FROM households)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY name) AS INTEGER) AS position, name FROM n WHERE name IS NOT NULL
