-- Each distinct behaviour string, its row count, and whether it is counted.
SELECT behavior, count(*) AS n, behavior IN ('buy', 'pv') AS counted
FROM behavior_log
WHERE behavior IS NOT NULL
GROUP BY behavior
