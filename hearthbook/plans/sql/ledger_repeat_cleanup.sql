SELECT txn_id, user_id, kept_txn_id FROM (
  SELECT txn_id, user_id, MIN(txn_id) OVER (
    PARTITION BY user_id, ts, kind, category, account, amount, description, member, destination, recurring, frequency) AS kept_txn_id
  FROM transactions WHERE ts IS NOT NULL)
WHERE txn_id > kept_txn_id
