-- Distinct buyers and viewers per item in 60 s windows every 30 s.
WITH e AS (
  SELECT item_id, user_id, behavior, epoch_ms(ts) AS ms
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND ts IS NOT NULL AND behavior IN ('buy', 'pv')
), w AS (
  SELECT item_id, user_id, behavior, (ms // 30000) * 30000 AS window_start_ms FROM e
  UNION ALL
  SELECT item_id, user_id, behavior, (ms // 30000 - 1) * 30000 FROM e
)
SELECT item_id, window_start_ms, window_start_ms + 60000 AS window_end_ms,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewers
FROM w
GROUP BY item_id, window_start_ms
