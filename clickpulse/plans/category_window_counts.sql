-- Purchases and views per category in 60 s windows every 30 s.
WITH e AS (
  SELECT category_id, behavior, epoch_ms(ts) AS ms
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND ts IS NOT NULL AND behavior IN ('buy', 'pv')
), w AS (
  SELECT category_id, behavior, (ms // 30000) * 30000 AS window_start_ms FROM e
  UNION ALL
  SELECT category_id, behavior, (ms // 30000 - 1) * 30000 FROM e
)
SELECT category_id,
       count(*) FILTER (WHERE behavior = 'buy') AS buy_cnt,
       count(*) FILTER (WHERE behavior = 'pv') AS view_cnt,
       window_start_ms,
       window_start_ms + 60000 AS window_end_ms
FROM w
GROUP BY category_id, window_start_ms
