WITH req AS (SELECT user_id, txn_id FROM ledger_edits WHERE action = 'delete')
SELECT r.user_id, COUNT(*) AS requests,
  (SELECT COUNT(*) FROM transactions t WHERE t.user_id = r.user_id AND t.txn_id IN (SELECT txn_id FROM req q WHERE q.user_id = r.user_id)) AS removed
FROM req r GROUP BY r.user_id
