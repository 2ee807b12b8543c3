WITH months AS (
  SELECT user_id, category, CAST(date_trunc('month', ts) AS DATE) AS month, SUM(COALESCE(amount, 0)) AS spent
  FROM transactions WHERE ts IS NOT NULL AND kind = 'Gasto' AND category IS NOT NULL
  GROUP BY ALL),
past AS (
  SELECT *, CAST(month + INTERVAL 1 MONTH AS DATE) AS next_month,
         QUANTILE_DISC(spent, 0.5) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS usual,
         LAG(month, 2) OVER w AS third
  FROM months WINDOW w AS (PARTITION BY user_id, category ORDER BY month))
SELECT p.user_id, p.category, p.next_month AS month, CAST(GREATEST(p.usual, 0) AS DECIMAL(38,2)) AS forecast,
       CASE WHEN p.next_month < DATE '2024-06-01' THEN CAST(COALESCE(m.spent, 0) AS DECIMAL(38,2)) END AS actual
FROM past p LEFT JOIN months m ON m.user_id = p.user_id AND m.category = p.category AND m.month = p.next_month
WHERE p.third = p.month - INTERVAL 2 MONTH AND p.next_month <= DATE '2024-06-01'
