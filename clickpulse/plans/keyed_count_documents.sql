-- Documents {"<item>": purchases} for 20 s windows bought in but not viewed.
WITH c AS (
WITH e AS (
  SELECT item_id, behavior, epoch_ms(ts) AS ms
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND ts IS NOT NULL AND behavior IN ('buy', 'pv')
), w AS (
  SELECT item_id, behavior, (ms // 10000) * 10000 AS window_start_ms FROM e
  UNION ALL
  SELECT item_id, behavior, (ms // 10000 - 1) * 10000 FROM e
)
SELECT item_id,
       count(*) FILTER (WHERE behavior = 'buy') AS buy_cnt,
       count(*) FILTER (WHERE behavior = 'pv') AS view_cnt
FROM w
GROUP BY item_id, window_start_ms
)
SELECT json_object(CAST(item_id AS VARCHAR), buy_cnt) AS document FROM c WHERE buy_cnt > 0 AND view_cnt = 0
