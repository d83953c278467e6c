WITH fields AS (
  SELECT
    doc_id,
    indexed_at,
    source ->> '$.itemId' AS item,
    source ->> '$.bayCnt' AS bay,
    source ->> '$.showCnt' AS shown,
    source ->> '$."@timestamp"' AS start_ms,
    source ->> '$.to' AS end_ms
  FROM index_documents
  WHERE index_name = 'idx_full'
),
typed AS (
  SELECT
    doc_id,
    indexed_at,
    TRY_CAST(item AS INTEGER) AS item_id,
    TRY_CAST(bay AS BIGINT) AS buy_cnt,
    TRY_CAST(shown AS BIGINT) AS view_cnt,
    TRY_CAST(start_ms AS BIGINT) AS start_ms,
    TRY_CAST(end_ms AS BIGINT) AS end_ms
  FROM fields
  WHERE list_bool_and([regexp_full_match(f, '-?[0-9]+') FOR f IN [item, bay, shown, start_ms, end_ms]])
    AND item IS NOT NULL AND bay IS NOT NULL AND shown IS NOT NULL AND start_ms IS NOT NULL AND end_ms IS NOT NULL
),
latest AS (
  SELECT *
  FROM typed
  WHERE item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id, start_ms, end_ms ORDER BY indexed_at DESC, doc_id DESC) = 1
)
SELECT
  item_id,
  CAST(epoch_ms(start_ms) AS DATE) AS day,
  CAST(sum(buy_cnt) AS BIGINT) AS buy_cnt,
  CAST(sum(view_cnt) AS BIGINT) AS view_cnt
FROM latest
WHERE end_ms - start_ms = 60000 AND start_ms % 60000 = 0
GROUP BY ALL
