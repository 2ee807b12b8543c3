WITH ledger AS (
  SELECT txn_id, user_id, ts, kind, category, account,
         CAST(COALESCE(amount, 0) AS DECIMAL(38,2)) AS amount,
         description, member, destination, recurring, frequency
  FROM transactions WHERE ts IS NOT NULL)
SELECT request_id, user_id, reason IS NULL AS accepted, reason FROM (
  SELECT r.request_id, r.user_id, CASE WHEN r.name IS NULL OR r.name = '' THEN 'empty_name'
    WHEN r.action NOT IN ('add', 'delete') THEN 'bad_action'
    WHEN r.action = 'add' AND (r.account_type IS NULL OR r.account_type NOT IN ('Efectivo', 'Banco', 'Crédito', 'Inversión', 'Otro')) THEN 'bad_type'
    WHEN r.action = 'delete' AND EXISTS (SELECT 1 FROM ledger l WHERE l.user_id = r.user_id AND (l.account = r.name OR l.destination = r.name)) THEN 'in_use'
  END AS reason FROM catalog_requests r WHERE r.target = 'account')
