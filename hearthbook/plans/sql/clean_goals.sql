SELECT user_id, name, CAST(COALESCE(target_amount, 0) AS DECIMAL(38,2)) AS target_amount, CAST(COALESCE(contributed, 0) AS DECIMAL(38,2)) AS contributed, target_date FROM goals
