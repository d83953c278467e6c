-- Purchases and views per item per UTC clock hour.
SELECT item_id,
       count(*) FILTER (WHERE behavior = 'buy') AS buy_cnt,
       count(*) FILTER (WHERE behavior = 'pv') AS view_cnt,
       (epoch_ms(ts) // 3600000) * 3600000 AS window_start_ms,
       (epoch_ms(ts) // 3600000) * 3600000 + 3600000 AS window_end_ms
FROM behavior_log
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND ts IS NOT NULL AND behavior IN ('buy', 'pv')
GROUP BY item_id, window_start_ms
