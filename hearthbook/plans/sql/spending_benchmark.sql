WITH totals AS (
  SELECT user_id, category, CAST(SUM(COALESCE(amount, 0)) AS DECIMAL(38,2)) AS total
  FROM transactions WHERE ts IS NOT NULL AND kind = 'Gasto' AND category IS NOT NULL
  GROUP BY user_id, category),
compared AS (
  SELECT user_id, category, total, COUNT(*) OVER (PARTITION BY category) AS households,
         MEDIAN(CAST(total AS DOUBLE)) OVER (PARTITION BY category) AS median,
         RANK() OVER (PARTITION BY category ORDER BY total) - 1 AS smaller
  FROM totals)
SELECT user_id, category, total, households, median, 100.0 * smaller / households AS below
FROM compared WHERE households >= 5
