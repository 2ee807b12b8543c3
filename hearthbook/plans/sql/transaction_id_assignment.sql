SELECT e.entry_id, e.user_id, COALESCE((SELECT MAX(t.txn_id) FROM transactions t WHERE t.user_id = e.user_id), 0)
  + row_number() OVER (PARTITION BY e.user_id ORDER BY e.entry_id) AS txn_id FROM entries e
