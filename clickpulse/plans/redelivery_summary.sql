-- Records, distinct messages and redelivered copies per partition.
WITH m AS (
  SELECT kafka_partition, message_key, value, count(*) AS copies
  FROM behavior_messages
  GROUP BY kafka_partition, message_key, value
)
SELECT kafka_partition, sum(copies)::BIGINT AS records, count(*) AS messages,
       (sum(copies) - count(*))::BIGINT AS redelivered
FROM m
GROUP BY kafka_partition
