-- Committed position, end offset and unread records per consumer group and partition.
WITH latest AS (
  SELECT consumer_group, kafka_partition, committed_offset
  FROM (
    SELECT *, row_number() OVER (PARTITION BY consumer_group, kafka_partition
                                 ORDER BY commit_ts DESC, committed_offset DESC) AS rn
    FROM consumer_offsets
  ) AS r
  WHERE rn = 1
), parts AS (
  SELECT kafka_partition, max(kafka_offset) + 1 AS end_offset, count(*) AS records
  FROM behavior_messages GROUP BY kafka_partition
), groups AS (
  SELECT DISTINCT consumer_group FROM consumer_offsets
)
SELECT g.consumer_group, p.kafka_partition, l.committed_offset, p.end_offset,
       CASE WHEN l.committed_offset IS NULL THEN p.records
            ELSE (SELECT count(*) FROM behavior_messages m
                  WHERE m.kafka_partition = p.kafka_partition AND m.kafka_offset >= l.committed_offset)
       END AS lag_records
FROM groups g CROSS JOIN parts p
LEFT JOIN latest l ON l.consumer_group = g.consumer_group AND l.kafka_partition = p.kafka_partition
