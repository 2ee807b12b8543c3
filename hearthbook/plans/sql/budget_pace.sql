WITH ledger AS (
  SELECT txn_id, user_id, ts, kind, category, account,
         CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount,
         description, member, destination, recurring, frequency
  FROM transactions WHERE ts IS NOT NULL),
cfg AS (
  SELECT user_id, ANY_VALUE(CASE WHEN json_valid(value) THEN value END) AS jv
  FROM config WHERE key = 'budget_config' GROUP BY user_id),
dec AS (
  SELECT h.user_id, COALESCE(json_type(c.jv) = 'OBJECT', FALSE) AS is_obj,
         CASE WHEN regexp_full_match(json_extract_string(c.jv, '$.period_start'), '\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(json_extract_string(c.jv, '$.period_start') AS DATE) END AS s,
         CASE WHEN regexp_full_match(json_extract_string(c.jv, '$.period_end'), '\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(json_extract_string(c.jv, '$.period_end') AS DATE) END AS e,
         CASE WHEN json_type(c.jv, '$.budget_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN TRY_CAST(json_extract_string(c.jv, '$.budget_amount') AS DECIMAL(38,2)) END AS amt
  FROM households h LEFT JOIN cfg c ON c.user_id = h.user_id),
settings AS (
  SELECT user_id,
         CASE WHEN is_obj AND s IS NOT NULL AND e IS NOT NULL THEN s ELSE DATE '2024-06-30' END AS period_start,
         CASE WHEN is_obj AND s IS NOT NULL AND e IS NOT NULL THEN e ELSE DATE '2024-06-30' + 15 END AS period_end,
         CAST(CASE WHEN is_obj THEN COALESCE(amt, 1000) ELSE 1000 END AS DECIMAL(38,2)) AS budget_amount,
         NOT is_obj AS is_default
  FROM dec),
paced AS (
  SELECT s.user_id, s.period_start, s.period_end, s.budget_amount,
    date_diff('day', s.period_start, s.period_end) + 1 AS len,
    CAST(COALESCE((SELECT SUM(l.amount) FROM ledger l WHERE l.user_id = s.user_id AND l.kind = 'Gasto'
      AND CAST(l.ts AS DATE) BETWEEN s.period_start AND LEAST(s.period_end, DATE '2024-06-30')), 0) AS DECIMAL(38,2)) AS spent
  FROM settings s),
e AS (
  SELECT *, LEAST(GREATEST(date_diff('day', period_start, DATE '2024-06-30') + 1, 0), GREATEST(len, 0)) AS elapsed
  FROM paced)
SELECT user_id, period_start, period_end, budget_amount, CAST(elapsed AS INTEGER) AS elapsed_days,
  spent AS spent_to_date,
  CASE WHEN len > 0 THEN CAST(budget_amount AS DOUBLE) * elapsed / len END AS expected_to_date,
  CAST(spent AS DOUBLE) > CASE WHEN len > 0 THEN CAST(budget_amount AS DOUBLE) * elapsed / len END AS over_pace
FROM e
