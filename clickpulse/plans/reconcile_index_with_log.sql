-- Compacted full-index documents against counts recomputed from the backfill files.
WITH p AS (
  SELECT index_name, doc_id, indexed_at, source,
         CASE WHEN regexp_full_match(t_item, '-?[0-9]+') THEN TRY_CAST(t_item AS INTEGER) END AS item_id,
         CASE WHEN regexp_full_match(t_start, '-?[0-9]+') THEN TRY_CAST(t_start AS BIGINT) END AS window_start_ms,
         CASE WHEN regexp_full_match(t_end, '-?[0-9]+') THEN TRY_CAST(t_end AS BIGINT) END AS window_end_ms,
         CASE WHEN regexp_full_match(t_cnt, '-?[0-9]+') THEN TRY_CAST(t_cnt AS BIGINT) END AS cnt,
         CASE WHEN regexp_full_match(t_bay, '-?[0-9]+') THEN TRY_CAST(t_bay AS BIGINT) END AS bay_cnt,
         CASE WHEN regexp_full_match(t_show, '-?[0-9]+') THEN TRY_CAST(t_show AS BIGINT) END AS show_cnt
  FROM (
    SELECT *,
           CASE WHEN json_valid(source) THEN json_extract_string(source, '$.itemId') END AS t_item,
           CASE WHEN json_valid(source) THEN json_extract_string(source, '$."@timestamp"') END AS t_start,
           CASE WHEN json_valid(source) THEN json_extract_string(source, '$.to') END AS t_end,
           CASE WHEN json_valid(source) THEN json_extract_string(source, '$.cnt') END AS t_cnt,
           CASE WHEN json_valid(source) THEN json_extract_string(source, '$.bayCnt') END AS t_bay,
           CASE WHEN json_valid(source) THEN json_extract_string(source, '$.showCnt') END AS t_show
    FROM index_documents
  ) AS raw
  WHERE index_name = 'idx_full'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY item_id, window_start_ms, window_end_ms
                               ORDER BY indexed_at DESC, doc_id DESC) AS rn
  FROM p
), i AS (
  SELECT item_id, window_start_ms, window_end_ms, bay_cnt AS index_buy, show_cnt AS index_view FROM r WHERE rn = 1
), c AS (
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
)
SELECT COALESCE(i.item_id, c.item_id) AS item_id,
       COALESCE(i.window_start_ms, c.window_start_ms) AS window_start_ms,
       COALESCE(i.window_end_ms, c.window_end_ms) AS window_end_ms,
       i.index_buy, i.index_view, c.buy_cnt AS log_buy, c.view_cnt AS log_view,
       CASE WHEN c.item_id IS NULL AND c.window_start_ms IS NULL THEN 'missing_in_log'
            WHEN i.item_id IS NULL AND i.window_start_ms IS NULL AND i.window_end_ms IS NULL THEN 'missing_in_index'
            WHEN i.index_buy IS NOT DISTINCT FROM c.buy_cnt AND i.index_view IS NOT DISTINCT FROM c.view_cnt THEN 'match'
            ELSE 'mismatch' END AS status
FROM i FULL OUTER JOIN c
  ON i.item_id = c.item_id AND i.window_start_ms = c.window_start_ms AND i.window_end_ms = c.window_end_ms
