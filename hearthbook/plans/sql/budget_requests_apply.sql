SELECT request_id, user_id, reason IS NULL AS accepted, reason FROM (
  SELECT request_id, user_id, CASE WHEN action <> 'set' THEN 'bad_action'
    WHEN start_date IS NULL OR end_date IS NULL OR start_date >= end_date THEN 'bad_period'
    WHEN amount IS NULL OR amount < 0 THEN 'bad_amount' END AS reason
  FROM catalog_requests WHERE target = 'budget')
