-- Per item: purchases, views and purchases per view over the whole table.
WITH c AS (
  SELECT item_id,
         count(*) FILTER (WHERE behavior = 'buy') AS buy_cnt,
         count(*) FILTER (WHERE behavior = 'pv') AS view_cnt
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND ts IS NOT NULL AND behavior IN ('buy', 'pv')
  GROUP BY item_id
)
SELECT item_id, buy_cnt, view_cnt,
       CASE WHEN view_cnt > 0 THEN buy_cnt::DOUBLE / view_cnt END AS rate
FROM c
