-- Per item: distinct users who viewed, carted, favourited and bought, and buyers per viewer.
WITH e AS (
  SELECT item_id, behavior, user_id FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND ts IS NOT NULL
    AND behavior IN ('pv', 'cart', 'fav', 'buy')
), f AS (
  SELECT item_id,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewers,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'cart') AS carters,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'fav') AS favers,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
  FROM e GROUP BY item_id
)
SELECT *, CASE WHEN viewers > 0 THEN buyers::DOUBLE / viewers END AS buyers_per_viewer FROM f
