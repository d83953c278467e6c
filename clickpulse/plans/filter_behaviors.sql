-- Complete events whose behaviour is exactly 'buy' or 'pv'.
SELECT user_id, item_id, category_id, behavior, ts
FROM behavior_log
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND ts IS NOT NULL AND behavior IN ('buy', 'pv')
