WITH kinds(name) AS (VALUES ('Ingreso'), ('Gasto'), ('Transferencia')),
defaults(kind, name) AS (VALUES ('Ingreso', 'Salario'), ('Ingreso', 'Freelance'), ('Ingreso', 'Regalo'),
    ('Ingreso', 'Inversión'), ('Ingreso', 'Otros Ingresos'), ('Gasto', 'Alquiler'), ('Gasto', 'Comida'),
    ('Gasto', 'Transporte'), ('Gasto', 'Servicios'), ('Gasto', 'Entretenimiento'), ('Gasto', 'Deudas'),
    ('Gasto', 'Otros Gastos')),
acc AS (SELECT user_id, name FROM accounts UNION
  SELECT user_id, 'Efectivo' FROM households h WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = h.user_id)),
cat AS (SELECT user_id, kind, name FROM categories UNION
  SELECT h.user_id, d.kind, d.name FROM households h CROSS JOIN defaults d
  WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.user_id = h.user_id)),
registered AS (SELECT user_id, 'account' AS field, '' AS kind, name FROM acc UNION
  SELECT user_id, 'destination', '', name FROM acc UNION SELECT user_id, 'destination', '', name FROM goals UNION
  SELECT user_id, 'member', '', name FROM members UNION SELECT user_id, 'category', kind, name FROM cat),
alike AS (
  SELECT user_id, field, kind, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS alike, MIN(name) AS name
  FROM registered GROUP BY ALL HAVING COUNT(DISTINCT name) = 1),
tx AS (
  SELECT t.*, COALESCE((SELECT k.name FROM kinds k WHERE lower(k.name) = lower(regexp_replace(t.kind, '^\s+|\s+$', '', 'g'))),
                       t.kind) AS new_kind
  FROM transactions t WHERE t.ts IS NOT NULL),
fixed AS (
  SELECT t.txn_id, t.user_id, t.kind AS old_kind, t.new_kind AS kind, t.category AS old_category, t.account AS old_account,
    t.member AS old_member, t.destination AS old_destination,
    CASE WHEN t.category = 'N/A' OR t.new_kind NOT IN ('Ingreso', 'Gasto') THEN t.category ELSE COALESCE(c.name, t.category) END AS category,
    CASE WHEN t.account = 'N/A' THEN t.account ELSE COALESCE(a.name, t.account) END AS account,
    CASE WHEN t.member = 'N/A' THEN t.member ELSE COALESCE(m.name, t.member) END AS member,
    CASE WHEN t.destination = 'N/A' THEN t.destination ELSE COALESCE(d.name, t.destination) END AS destination
  FROM tx t
  LEFT JOIN alike c ON c.user_id = t.user_id AND c.field = 'category' AND c.kind = t.new_kind
    AND c.alike = lower(regexp_replace(t.category, '^\s+|\s+$', '', 'g'))
  LEFT JOIN alike a ON a.user_id = t.user_id AND a.field = 'account' AND a.alike = lower(regexp_replace(t.account, '^\s+|\s+$', '', 'g'))
  LEFT JOIN alike m ON m.user_id = t.user_id AND m.field = 'member' AND m.alike = lower(regexp_replace(t.member, '^\s+|\s+$', '', 'g'))
  LEFT JOIN alike d ON d.user_id = t.user_id AND d.field = 'destination'
    AND d.alike = lower(regexp_replace(t.destination, '^\s+|\s+$', '', 'g')))
SELECT txn_id, user_id, kind, category, account, member, destination FROM fixed
WHERE kind <> old_kind OR category IS DISTINCT FROM old_category OR account IS DISTINCT FROM old_account
  OR member IS DISTINCT FROM old_member OR destination IS DISTINCT FROM old_destination
