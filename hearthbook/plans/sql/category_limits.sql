WITH lim AS (
  SELECT c.user_id, j.key AS category, CAST(j.atom AS DECIMAL(38,2)) AS budget_limit
  FROM (SELECT user_id, ANY_VALUE(value) AS value FROM config WHERE key = 'category_budgets' GROUP BY user_id) c,
       json_each(CASE WHEN json_valid(c.value) AND json_type(c.value) = 'OBJECT' THEN c.value ELSE '{}' END) j
  WHERE j.type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'))
SELECT * FROM lim
