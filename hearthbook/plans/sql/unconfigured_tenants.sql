SELECT user_id FROM households h WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = h.user_id)
  AND NOT EXISTS (SELECT 1 FROM transactions t WHERE t.user_id = h.user_id)
