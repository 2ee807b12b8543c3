WITH lines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY upload_id, line_no) AS rn FROM ledger_imports) WHERE rn = 1),
tok AS (SELECT upload_id, line_no, user_id, mode, uploaded_at, CASE WHEN fecha IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fecha END AS fecha, CASE WHEN tipo IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE tipo END AS tipo, CASE WHEN categoria IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE categoria END AS categoria, CASE WHEN cuenta IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE cuenta END AS cuenta, CASE WHEN monto IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE monto END AS monto, CASE WHEN descripcion IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE descripcion END AS descripcion, CASE WHEN miembro IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE miembro END AS miembro, CASE WHEN destino IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE destino END AS destino, CASE WHEN recurrente IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE recurrente END AS recurrente, CASE WHEN frecuencia IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE frecuencia END AS frecuencia FROM lines),
cls AS (SELECT upload_id, line_no, user_id, mode, uploaded_at, CASE WHEN regexp_matches(regexp_replace(fecha, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(?:Z|[+-]\d{2}:?\d{2})?$') THEN TRY_CAST(CASE WHEN regexp_extract(regexp_replace(fecha, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(?:Z|[+-]\d{2}:?\d{2})?$', 2) = '' THEN regexp_extract(regexp_replace(fecha, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(?:Z|[+-]\d{2}:?\d{2})?$', 1) ELSE regexp_extract(regexp_replace(fecha, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(?:Z|[+-]\d{2}:?\d{2})?$', 1) || ' ' || regexp_extract(regexp_replace(fecha, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(?:Z|[+-]\d{2}:?\d{2})?$', 2) END AS TIMESTAMP) WHEN regexp_matches(regexp_replace(fecha, '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(regexp_replace(fecha, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') END AS ts, tipo AS kind, categoria AS category, cuenta AS account, CASE WHEN regexp_matches(regexp_replace(monto, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(regexp_replace(monto, '^\s+|\s+$', '', 'g') AS DECIMAL(38,2)) END AS amount, COALESCE(descripcion, '') AS description, COALESCE(miembro, 'N/A') AS member, COALESCE(destino, 'N/A') AS destination, CASE WHEN recurrente IS NULL THEN FALSE WHEN lower(regexp_replace(recurrente, '^\s+|\s+$', '', 'g')) IN ('true','t','yes','y','1') THEN TRUE WHEN lower(regexp_replace(recurrente, '^\s+|\s+$', '', 'g')) IN ('false','f','no','n','0') THEN FALSE WHEN TRY_CAST(lower(regexp_replace(recurrente, '^\s+|\s+$', '', 'g')) AS DOUBLE) IS NOT NULL THEN TRY_CAST(lower(regexp_replace(recurrente, '^\s+|\s+$', '', 'g')) AS DOUBLE) <> 0 ELSE TRUE END AS recurring, COALESCE(frecuencia, 'Única/N/A') AS frequency FROM tok),
rsn AS (SELECT *, CASE WHEN ts IS NULL THEN 'bad_date' WHEN amount IS NULL THEN 'bad_amount' WHEN kind IS NULL THEN 'no_kind' END AS reason FROM cls),
present AS (SELECT upload_id, COUNT(fecha) > 0 AND COUNT(tipo) > 0 AND COUNT(categoria) > 0 AND COUNT(cuenta) > 0 AND COUNT(monto) > 0 AS ok
  FROM ledger_imports GROUP BY upload_id),
up AS (SELECT r.upload_id, MAX(r.user_id) AS user_id, MAX(r.mode) AS mode, MAX(r.uploaded_at) AS uploaded_at, COUNT(*) AS lines,
  CASE WHEN ANY_VALUE(p.ok) THEN COUNT(*) FILTER (WHERE r.reason IS NULL) ELSE 0 END AS valid_rows
  FROM rsn r JOIN present p USING (upload_id) GROUP BY r.upload_id),
seg AS (SELECT *, valid_rows > 0 AS applied,
  SUM(CASE WHEN valid_rows > 0 AND mode = 'replace' THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY uploaded_at, upload_id) AS segment FROM up),
stored AS (SELECT user_id, COUNT(*) AS n FROM transactions WHERE ts IS NOT NULL GROUP BY user_id),
outc AS (SELECT seg.*, CASE WHEN segment = 0 THEN COALESCE(stored.n, 0) ELSE 0 END
  + SUM(CASE WHEN applied THEN valid_rows ELSE 0 END) OVER (PARTITION BY seg.user_id, segment ORDER BY uploaded_at, upload_id) AS ledger_rows_after,
  MAX(segment) OVER (PARTITION BY seg.user_id) AS final_segment
  FROM seg LEFT JOIN stored ON stored.user_id = seg.user_id)
SELECT upload_id, user_id, mode, CAST(valid_rows AS BIGINT) AS valid_rows, CAST(lines - valid_rows AS BIGINT) AS dropped_rows,
  CAST(ledger_rows_after AS BIGINT) AS ledger_rows_after FROM outc
