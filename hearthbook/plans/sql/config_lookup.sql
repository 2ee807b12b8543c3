WITH c AS (SELECT user_id, ANY_VALUE(value) AS value FROM config WHERE key = 'budget_config' GROUP BY user_id)
SELECT h.user_id, COALESCE(c.value, '{}') AS value, c.user_id IS NOT NULL AS found FROM households h LEFT JOIN c USING (user_id)
