WITH hh AS (SELECT DISTINCT user_id FROM entries),
racc AS (SELECT user_id, name FROM accounts UNION ALL
  SELECT user_id, 'Efectivo' FROM hh WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = hh.user_id)),
rmem AS (SELECT user_id, name FROM members UNION ALL
  SELECT user_id, 'N/A' FROM hh WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.user_id = hh.user_id)),
defaults(kind, name) AS (VALUES ('Ingreso', 'Salario'), ('Ingreso', 'Freelance'), ('Ingreso', 'Regalo'),
    ('Ingreso', 'Inversión'), ('Ingreso', 'Otros Ingresos'), ('Gasto', 'Alquiler'), ('Gasto', 'Comida'),
    ('Gasto', 'Transporte'), ('Gasto', 'Servicios'), ('Gasto', 'Entretenimiento'), ('Gasto', 'Deudas'),
    ('Gasto', 'Otros Gastos')),
rcat0 AS (SELECT user_id, kind, name FROM categories UNION ALL
  SELECT hh.user_id, d.kind, d.name FROM hh CROSS JOIN defaults d WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.user_id = hh.user_id)),
rcat AS (SELECT * FROM rcat0 UNION ALL
  SELECT hh.user_id, k.kind, 'Otros' FROM hh CROSS JOIN (VALUES ('Ingreso'), ('Gasto')) k(kind)
  WHERE NOT EXISTS (SELECT 1 FROM rcat0 c WHERE c.user_id = hh.user_id AND c.kind = k.kind)),
chk AS (
  SELECT e.*,
    EXISTS (SELECT 1 FROM racc a WHERE a.user_id = e.user_id AND a.name = e.account) AS acc_ok,
    EXISTS (SELECT 1 FROM rmem m WHERE m.user_id = e.user_id AND m.name = e.member) AS mem_ok,
    (EXISTS (SELECT 1 FROM racc a WHERE a.user_id = e.user_id AND a.name = e.destination)
      OR EXISTS (SELECT 1 FROM goals g WHERE g.user_id = e.user_id AND g.name = e.destination))
      AND e.destination <> e.account AS dest_ok,
    EXISTS (SELECT 1 FROM rcat c WHERE c.user_id = e.user_id AND c.kind = e.kind AND c.name = e.category) AS cat_ok
  FROM entries e),
val AS (
  SELECT *, CASE
    WHEN kind IS NULL OR kind NOT IN ('Ingreso', 'Gasto', 'Transferencia') THEN 'bad_kind'
    WHEN amount IS NULL OR amount < 0.01 THEN 'bad_amount'
    WHEN NOT acc_ok THEN 'unknown_account'
    WHEN NOT mem_ok THEN 'unknown_member'
    WHEN kind = 'Transferencia' AND NOT COALESCE(dest_ok, FALSE) THEN 'bad_destination'
    WHEN kind <> 'Transferencia' AND NOT cat_ok THEN 'bad_category'
    WHEN recurring AND kind IN ('Ingreso', 'Gasto') AND COALESCE(frequency, 'Mensual') NOT IN
      ('Semanal', 'Quincenal', 'Mensual', 'Bimensual', 'Trimestral', 'Anual', 'Única/N/A') THEN 'bad_frequency'
  END AS reason FROM chk),
num AS (SELECT entry_id, COALESCE((SELECT MAX(t.txn_id) FROM transactions t WHERE t.user_id = val.user_id), 0)
  + row_number() OVER (PARTITION BY user_id ORDER BY entry_id) AS txn_id FROM val WHERE reason IS NULL)
SELECT v.entry_id, v.user_id, v.reason IS NULL AS accepted, v.reason, n.txn_id FROM val v LEFT JOIN num n USING (entry_id)
