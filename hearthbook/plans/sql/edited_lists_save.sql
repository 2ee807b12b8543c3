WITH newest AS (
  SELECT user_id, target, ARG_MAX(items, save_id) AS items
  FROM saved_lists WHERE target IN ('category', 'member') GROUP BY user_id, target),
items AS (SELECT user_id, target, UNNEST(items) AS item FROM newest),
saved AS (
  SELECT user_id, target, CASE WHEN target = 'category' THEN item.kind END AS kind, item.name AS name
  FROM items WHERE item.name IS NOT NULL AND (target = 'member' OR item.kind IS NOT NULL)),
stored AS (
  SELECT user_id, 'category' AS target, kind, name FROM categories
  UNION ALL
  SELECT user_id, 'member', NULL, name FROM members),
counted AS (
  SELECT user_id, target, kind, name, 1 AS before, 0 AS after FROM stored
  WHERE (user_id, target) IN (SELECT (user_id, target) FROM newest)
  UNION ALL
  SELECT user_id, target, kind, name, 0, 1 FROM saved)
SELECT user_id, target, kind, name, SUM(before) AS rows_before, SUM(after) AS rows_after
FROM counted GROUP BY user_id, target, kind, name HAVING SUM(before) <> SUM(after)
