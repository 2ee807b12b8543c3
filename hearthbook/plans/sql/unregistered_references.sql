WITH ledger AS (
  SELECT txn_id, user_id, ts, kind, category, account,
         CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount,
         description, member, destination, recurring, frequency
  FROM transactions WHERE ts IS NOT NULL),
hh AS (SELECT DISTINCT user_id FROM ledger),
racc AS (SELECT user_id, name FROM accounts UNION ALL
  SELECT user_id, 'Efectivo' FROM hh WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = hh.user_id)),
defaults(kind, name) AS (VALUES ('Ingreso', 'Salario'), ('Ingreso', 'Freelance'), ('Ingreso', 'Regalo'),
    ('Ingreso', 'Inversión'), ('Ingreso', 'Otros Ingresos'), ('Gasto', 'Alquiler'), ('Gasto', 'Comida'),
    ('Gasto', 'Transporte'), ('Gasto', 'Servicios'), ('Gasto', 'Entretenimiento'), ('Gasto', 'Deudas'),
    ('Gasto', 'Otros Gastos')),
rcat AS (SELECT user_id, kind, name FROM categories UNION ALL
  SELECT hh.user_id, d.kind, d.name FROM hh CROSS JOIN defaults d WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.user_id = hh.user_id)),
refs AS (SELECT l.txn_id, l.user_id, l.account AS name FROM ledger l UNION
  SELECT l.txn_id, l.user_id, l.destination FROM ledger l WHERE NOT EXISTS (SELECT 1 FROM goals g WHERE g.user_id = l.user_id AND g.name = l.destination))
SELECT user_id, 'member' AS target, CAST(NULL AS VARCHAR) AS kind, member AS name, COUNT(*) AS uses FROM ledger l
  WHERE member IS NOT NULL AND member <> 'N/A' AND NOT EXISTS (SELECT 1 FROM members m WHERE m.user_id = l.user_id AND m.name = l.member)
  GROUP BY user_id, member
UNION ALL SELECT user_id, 'account', NULL, name, COUNT(*) FROM refs r
  WHERE name IS NOT NULL AND name <> 'N/A' AND NOT EXISTS (SELECT 1 FROM racc a WHERE a.user_id = r.user_id AND a.name = r.name)
  GROUP BY user_id, name
UNION ALL SELECT user_id, 'category', kind, category, COUNT(*) FROM ledger l
  WHERE kind IN ('Ingreso', 'Gasto') AND category IS NOT NULL AND category <> 'N/A'
    AND NOT EXISTS (SELECT 1 FROM rcat c WHERE c.user_id = l.user_id AND c.kind = l.kind AND c.name = l.category)
  GROUP BY user_id, kind, category
