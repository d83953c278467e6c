-- The full index after writing recomputed counts under ids item:start:end.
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
), n AS (
  SELECT item_id::VARCHAR || ':' || window_start_ms::VARCHAR || ':' || window_end_ms::VARCHAR AS doc_id,
         json_object('itemId', item_id::VARCHAR, 'bayCnt', buy_cnt::VARCHAR, 'showCnt', view_cnt::VARCHAR,
                     '@timestamp', window_start_ms::VARCHAR, 'to', window_end_ms::VARCHAR)::VARCHAR AS source
  FROM c
)
SELECT doc_id, source, true AS is_new FROM n
UNION ALL
SELECT d.doc_id, d.source, false FROM index_documents d
WHERE d.index_name = 'idx_full' AND NOT EXISTS (SELECT 1 FROM n WHERE n.doc_id = d.doc_id)
