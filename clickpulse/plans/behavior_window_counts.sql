-- Counts of pv, cart, fav and buy per item in 60 s windows every 30 s.
WITH e AS (
  SELECT item_id, behavior, epoch_ms(ts) AS ms
  FROM behavior_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND ts IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
), w AS (
  SELECT item_id, behavior, (ms // 30000) * 30000 AS window_start_ms FROM e
  UNION ALL
  SELECT item_id, behavior, (ms // 30000 - 1) * 30000 FROM e
)
SELECT item_id, window_start_ms, window_start_ms + 60000 AS window_end_ms,
       count(*) FILTER (WHERE behavior = 'pv') AS pv_cnt,
       count(*) FILTER (WHERE behavior = 'cart') AS cart_cnt,
       count(*) FILTER (WHERE behavior = 'fav') AS fav_cnt,
       count(*) FILTER (WHERE behavior = 'buy') AS buy_cnt
FROM w
GROUP BY item_id, window_start_ms
