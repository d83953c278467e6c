-- Bulk action and source lines for the three indices, ids item:start:end.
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
), d AS (
  SELECT 'idx_full' AS index_name, item_id, window_start_ms, window_end_ms,
         json_object('itemId', item_id::VARCHAR, 'bayCnt', buy_cnt::VARCHAR, 'showCnt', view_cnt::VARCHAR, '@timestamp', window_start_ms::VARCHAR, 'to', window_end_ms::VARCHAR)::VARCHAR AS document
  FROM c
  UNION ALL
  SELECT 'idx_bay', item_id, window_start_ms, window_end_ms,
         json_object('itemId', item_id::VARCHAR, 'cnt', buy_cnt::VARCHAR, '@timestamp', window_start_ms::VARCHAR, 'to', window_end_ms::VARCHAR)::VARCHAR
  FROM c WHERE buy_cnt > 0
  UNION ALL
  SELECT 'idx_show', item_id, window_start_ms, window_end_ms,
         json_object('itemId', item_id::VARCHAR, 'cnt', view_cnt::VARCHAR, '@timestamp', window_start_ms::VARCHAR, 'to', window_end_ms::VARCHAR)::VARCHAR
  FROM c WHERE view_cnt > 0
)
SELECT index_name, item_id::VARCHAR || ':' || window_start_ms::VARCHAR || ':' || window_end_ms::VARCHAR AS doc_id,
       json_object('index', json_object('_index', index_name, '_id', item_id::VARCHAR || ':' || window_start_ms::VARCHAR || ':' || window_end_ms::VARCHAR))::VARCHAR AS action,
       document
FROM d
