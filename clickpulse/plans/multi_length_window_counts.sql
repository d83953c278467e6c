-- Purchases and views per item in 20 s windows every 10 s, 60 s windows every 30 s, and clock hours.
WITH e AS (
  SELECT item_id, behavior, epoch_ms(ts) AS ms
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND ts IS NOT NULL AND behavior IN ('buy', 'pv')
), w AS (
  SELECT item_id, behavior, (ms // 10000 - back) * 10000 AS window_start_ms, 20000 AS size FROM e, (VALUES (0), (1)) AS b(back)
  UNION ALL
  SELECT item_id, behavior, (ms // 30000 - back) * 30000, 60000 FROM e, (VALUES (0), (1)) AS b(back)
  UNION ALL
  SELECT item_id, behavior, (ms // 3600000) * 3600000, 3600000 FROM e
)
SELECT item_id,
       count(*) FILTER (WHERE behavior = 'buy') AS buy_cnt,
       count(*) FILTER (WHERE behavior = 'pv') AS view_cnt,
       window_start_ms,
       window_start_ms + size AS window_end_ms
FROM w
GROUP BY item_id, window_start_ms, size
