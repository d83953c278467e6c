-- Item window counts over distinct events (rows equal in all five columns count once).
WITH e AS (
  SELECT item_id, behavior, epoch_ms(ts) AS ms
  FROM (SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM behavior_log) AS d
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND ts IS NOT NULL AND behavior IN ('buy', 'pv')
), w AS (
  SELECT item_id, behavior, (ms // 30000) * 30000 AS window_start_ms FROM e
  UNION ALL
  SELECT item_id, behavior, (ms // 30000 - 1) * 30000 FROM e
)
SELECT item_id,
       count(*) FILTER (WHERE behavior = 'buy') AS buy_cnt,
       count(*) FILTER (WHERE behavior = 'pv') AS view_cnt,
       window_start_ms,
       window_start_ms + 60000 AS window_end_ms
FROM w
GROUP BY item_id, window_start_ms
