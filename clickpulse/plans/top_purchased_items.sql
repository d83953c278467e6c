-- The ten items with the most buys in each window.
WITH c AS (
WITH e AS (
  SELECT item_id, behavior, epoch_ms(ts) AS ms
  FROM behavior_log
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
), r AS (
  SELECT window_start_ms, window_end_ms, item_id, buy_cnt,
         row_number() OVER (PARTITION BY window_start_ms ORDER BY buy_cnt DESC, item_id ASC) AS rank
  FROM c WHERE buy_cnt > 0
)
SELECT window_start_ms, window_end_ms, CAST(rank AS INTEGER) AS rank, item_id, buy_cnt FROM r WHERE rank <= 10
