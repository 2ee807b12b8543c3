WITH cat AS (
  SELECT c.user_id, c.kind, c.name FROM categories c WHERE c.user_id IN (SELECT user_id FROM households)
  UNION ALL
  SELECT h.user_id, d.kind, d.name FROM households h
  CROSS JOIN (VALUES ('Ingreso', 'Salario'), ('Ingreso', 'Freelance'), ('Ingreso', 'Regalo'),
    ('Ingreso', 'Inversión'), ('Ingreso', 'Otros Ingresos'), ('Gasto', 'Alquiler'), ('Gasto', 'Comida'),
    ('Gasto', 'Transporte'), ('Gasto', 'Servicios'), ('Gasto', 'Entretenimiento'), ('Gasto', 'Deudas'),
    ('Gasto', 'Otros Gastos')) AS d(kind, name)
  WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.user_id = h.user_id)),
lim AS (
  SELECT c.user_id, j.key AS category, CAST(j.atom AS DECIMAL(38,2)) AS budget_limit
  FROM (SELECT user_id, ANY_VALUE(value) AS value FROM config WHERE key = 'category_budgets' GROUP BY user_id) c,
       json_each(CASE WHEN json_valid(c.value) AND json_type(c.value) = 'OBJECT' THEN c.value ELSE '{}' END) j
  WHERE j.type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'))
SELECT DISTINCT cat.user_id, cat.name AS category,
  CAST(COALESCE(lim.budget_limit, 0) AS DECIMAL(38,2)) AS budget_limit
FROM cat LEFT JOIN lim ON lim.user_id = cat.user_id AND lim.category = cat.name WHERE cat.kind = 'Gasto'
