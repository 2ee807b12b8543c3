WITH cat AS (
  SELECT c.user_id, c.kind, c.name FROM categories c WHERE c.user_id IN (SELECT user_id FROM households)
  UNION ALL
  SELECT h.user_id, d.kind, d.name FROM households h
  CROSS JOIN (VALUES ('Ingreso', 'Salario'), ('Ingreso', 'Freelance'), ('Ingreso', 'Regalo'),
    ('Ingreso', 'Inversión'), ('Ingreso', 'Otros Ingresos'), ('Gasto', 'Alquiler'), ('Gasto', 'Comida'),
    ('Gasto', 'Transporte'), ('Gasto', 'Servicios'), ('Gasto', 'Entretenimiento'), ('Gasto', 'Deudas'),
    ('Gasto', 'Otros Gastos')) AS d(kind, name)
  WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.user_id = h.user_id))
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY kind = 'Gasto', name) AS INTEGER) AS position, name
FROM cat WHERE kind IN ('Ingreso', 'Gasto')
