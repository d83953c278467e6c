-- Per-user sessions split where consecutive events are 30 minutes or more apart.
WITH e AS (
  SELECT user_id, behavior, ts FROM behavior_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND ts IS NOT NULL
), g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) < INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS starts_new
  FROM e
), s AS (
  SELECT *, sum(starts_new) OVER (PARTITION BY user_id ORDER BY ts, starts_new DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM g
)
SELECT user_id,
       min(ts) AS session_start,
       max(ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events,
       count(*) FILTER (WHERE behavior = 'buy') AS buy_cnt,
       count(*) FILTER (WHERE behavior = 'pv') AS view_cnt
FROM s
GROUP BY user_id, session
