WITH ledger AS (
  SELECT txn_id, user_id, ts, kind, category, account,
         CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount,
         description, member, destination, recurring, frequency
  FROM transactions WHERE ts IS NOT NULL),
spans AS (
  SELECT user_id, GREATEST(MIN(CAST(ts AS DATE)), DATE '2024-05-31') AS first, MAX(CAST(ts AS DATE)) AS last
  FROM ledger GROUP BY user_id),
inside AS (
  SELECT l.*, CAST(l.ts AS DATE) AS day FROM ledger l JOIN spans s USING (user_id)
  WHERE CAST(l.ts AS DATE) BETWEEN s.first AND s.last AND l.kind IN ('Ingreso', 'Gasto')),
cats AS (
  SELECT user_id, CASE WHEN kind = 'Gasto' THEN 'expense_category' ELSE 'income_category' END AS section,
    category AS label, SUM(amount) AS amount
  FROM inside WHERE category IS NOT NULL GROUP BY ALL),
days AS (
  SELECT user_id, strftime(day, '%Y-%m-%d') AS label, SUM(CASE WHEN kind = 'Ingreso' THEN amount ELSE 0 END) AS income,
    SUM(CASE WHEN kind = 'Gasto' THEN amount ELSE 0 END) AS expense
  FROM inside GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY label) AS position FROM days)
SELECT user_id, section, label, row_number() OVER (PARTITION BY user_id, section ORDER BY amount DESC, label) AS position,
  amount, CAST(amount AS DOUBLE) / NULLIF(CAST(SUM(amount) OVER (PARTITION BY user_id, section) AS DOUBLE), 0) * 100 AS share
FROM cats
UNION ALL SELECT user_id, 'income_day', label, position, income, NULL FROM numbered
UNION ALL SELECT user_id, 'expense_day', label, position, expense, NULL FROM numbered
UNION ALL SELECT user_id, 'balance_day', label, position,
  SUM(income - expense) OVER (PARTITION BY user_id ORDER BY label), NULL FROM numbered
