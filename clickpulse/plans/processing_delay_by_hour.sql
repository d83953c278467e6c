WITH records AS (
  SELECT *, row_number() OVER () AS record, date_trunc('hour', broker_ts) AS hour_start
  FROM behavior_messages
),
finished AS (
  SELECT r.record, c.consumer_group, r.hour_start, epoch_us(min(c.commit_ts)) - epoch_us(any_value(r.broker_ts)) AS waited
  FROM records r
  JOIN consumer_offsets c
    ON c.topic = r.topic AND c.kafka_partition = r.kafka_partition AND c.committed_offset > r.kafka_offset
  GROUP BY r.record, c.consumer_group, r.hour_start
),
hours AS (
  SELECT hour_start, count(*) AS records FROM records GROUP BY hour_start
)
SELECT
  g.consumer_group,
  h.hour_start,
  h.records,
  count(f.record) AS done,
  avg(f.waited) / 1e6 AS avg_delay_s,
  max(f.waited) / 1e6 AS max_delay_s
FROM hours h
CROSS JOIN (SELECT DISTINCT consumer_group FROM consumer_offsets) g
LEFT JOIN finished f ON f.hour_start = h.hour_start AND f.consumer_group = g.consumer_group
GROUP BY g.consumer_group, h.hour_start, h.records
