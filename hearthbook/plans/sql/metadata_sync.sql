WITH lines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY upload_id, line_no) AS rn FROM ledger_imports) WHERE rn = 1),
tok AS (SELECT upload_id, line_no, user_id, mode, uploaded_at, CASE WHEN fecha IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fecha END AS fecha, CASE WHEN tipo IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE tipo END AS tipo, CASE WHEN categoria IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE categoria END AS categoria, CASE WHEN cuenta IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE cuenta END AS cuenta, CASE WHEN monto IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE monto END AS monto, CASE WHEN descripcion IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE descripcion END AS descripcion, CASE WHEN miembro IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE miembro END AS miembro, CASE WHEN destino IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE destino END AS destino, CASE WHEN recurrente IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE recurrente END AS recurrente, CASE WHEN frecuencia IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE frecuencia END AS frecuencia FROM lines),
cls AS (SELECT upload_id, line_no, user_id, mode, uploaded_at, CASE WHEN regexp_matches(regexp_replace(fecha, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(?:Z|[+-]\d{2}:?\d{2})?$') THEN TRY_CAST(CASE WHEN regexp_extract(regexp_replace(fecha, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(?:Z|[+-]\d{2}:?\d{2})?$', 2) = '' THEN regexp_extract(regexp_replace(fecha, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(?:Z|[+-]\d{2}:?\d{2})?$', 1) ELSE regexp_extract(regexp_replace(fecha, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(?:Z|[+-]\d{2}:?\d{2})?$', 1) || ' ' || regexp_extract(regexp_replace(fecha, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(?:Z|[+-]\d{2}:?\d{2})?$', 2) END AS TIMESTAMP) WHEN regexp_matches(regexp_replace(fecha, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(regexp_replace(fecha, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') END AS ts, tipo AS kind, categoria AS category, cuenta AS account, CASE WHEN regexp_matches(regexp_replace(monto, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(regexp_replace(monto, '^\s+|\s+$', '', 'g') AS DECIMAL(38,2)) END AS amount, COALESCE(descripcion, '') AS description, COALESCE(miembro, 'N/A') AS member, COALESCE(destino, 'N/A') AS destination, CASE WHEN recurrente IS NULL THEN FALSE WHEN lower(regexp_replace(recurrente, '^\s+|\s+$', '', 'g')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(regexp_replace(recurrente, '^\s+|\s+$', '', 'g')) IN ('false','f','no','n','0') THEN FALSE WHEN TRY_CAST(lower(regexp_replace(recurrente, '^\s+|\s+$', '', 'g')) AS DOUBLE) IS NOT NULL THEN TRY_CAST(lower(regexp_replace(recurrente, '^\s+|\s+$', '', 'g')) AS DOUBLE) <> 0 ELSE TRUE END AS recurring, COALESCE(frecuencia, 'Única/N/A') AS frequency FROM tok),
rsn AS (SELECT *, CASE WHEN ts IS NULL THEN 'bad_date' WHEN amount IS NULL THEN 'bad_amount' WHEN kind IS NULL THEN 'no_kind' END AS reason FROM cls),
batch AS (SELECT * FROM rsn WHERE reason IS NULL),
used AS (SELECT user_id, account AS name FROM batch UNION
  SELECT user_id, destination FROM batch b WHERE NOT EXISTS (SELECT 1 FROM goals g WHERE g.user_id = b.user_id AND g.name = b.destination)),
known AS (SELECT user_id, name FROM accounts UNION ALL
  SELECT DISTINCT user_id, 'Efectivo' FROM batch b WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = b.user_id)),
newacc AS (SELECT DISTINCT user_id, name, 'Importada' AS account_type, CAST(0 AS DECIMAL(38,2)) AS opening_balance FROM used u
  WHERE name IS NOT NULL AND name <> 'N/A' AND NOT EXISTS (SELECT 1 FROM known k WHERE k.user_id = u.user_id AND k.name = u.name)),
defaults(kind, name) AS (VALUES ('Ingreso', 'Salario'), ('Ingreso', 'Freelance'), ('Ingreso', 'Regalo'),
    ('Ingreso', 'Inversión'), ('Ingreso', 'Otros Ingresos'), ('Gasto', 'Alquiler'), ('Gasto', 'Comida'),
    ('Gasto', 'Transporte'), ('Gasto', 'Servicios'), ('Gasto', 'Entretenimiento'), ('Gasto', 'Deudas'),
    ('Gasto', 'Otros Gastos')),
kcat AS (SELECT user_id, kind, name FROM categories UNION ALL
  SELECT b.user_id, d.kind, d.name FROM (SELECT DISTINCT user_id FROM batch) b CROSS JOIN defaults d
  WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.user_id = b.user_id)),
newcat AS (SELECT DISTINCT user_id, kind, category AS name FROM batch b WHERE kind IN ('Ingreso', 'Gasto')
  AND category IS NOT NULL AND category <> 'N/A'
  AND NOT EXISTS (SELECT 1 FROM kcat k WHERE k.user_id = b.user_id AND k.kind = b.kind AND k.name = b.category))
SELECT DISTINCT 'member' AS target, user_id, CAST(NULL AS VARCHAR) AS kind, member AS name FROM batch b WHERE member <> 'N/A'
  AND NOT EXISTS (SELECT 1 FROM members m WHERE m.user_id = b.user_id AND m.name = b.member)
UNION ALL SELECT 'account', user_id, NULL, name FROM newacc
UNION ALL SELECT 'category', user_id, kind, name FROM newcat
