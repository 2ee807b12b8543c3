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
lim AS (
  SELECT c.user_id, j.key AS category, CAST(j.atom AS DECIMAL(38,2)) AS budget_limit
  FROM (SELECT user_id, ANY_VALUE(value) AS value FROM config WHERE key = 'category_budgets' GROUP BY user_id) c,
       json_each(CASE WHEN json_valid(c.value) AND json_type(c.value) = 'OBJECT' THEN c.value ELSE '{}' END) j
  WHERE j.type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')),
bva AS (
  SELECT lim.user_id, lim.category, lim.budget_limit,
    CAST(COALESCE((SELECT SUM(l.amount) FROM ledger l JOIN settings s ON s.user_id = l.user_id
      WHERE l.user_id = lim.user_id AND l.kind = 'Gasto' AND l.category = lim.category
        AND CAST(l.ts AS DATE) BETWEEN s.period_start AND s.period_end), 0) AS DECIMAL(38,2)) AS spent
  FROM lim WHERE lim.budget_limit > 0 AND lim.user_id IN (SELECT user_id FROM households))
SELECT user_id, category, budget_limit, spent, CAST(spent - budget_limit AS DECIMAL(38,2)) AS over FROM bva WHERE spent > budget_limit
