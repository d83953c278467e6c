-- One document per logical window of each count index: the latest written.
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
  WHERE index_name IN ('idx_full', 'idx_bay', 'idx_show')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY index_name, item_id, window_start_ms, window_end_ms
                               ORDER BY indexed_at DESC, doc_id DESC) AS rn
  FROM p
)
SELECT index_name, doc_id, indexed_at, source FROM r WHERE rn = 1
UNION ALL
SELECT index_name, doc_id, indexed_at, source FROM index_documents
WHERE index_name IS NULL OR index_name NOT IN ('idx_full', 'idx_bay', 'idx_show')
