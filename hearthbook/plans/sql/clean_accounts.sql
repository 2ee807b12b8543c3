SELECT user_id, name, account_type, CAST(COALESCE(opening_balance, 0) AS DECIMAL(38,2)) AS opening_balance FROM accounts
