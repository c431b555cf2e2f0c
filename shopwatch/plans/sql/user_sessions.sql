SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS event_count,
    count(*) FILTER (behavior = 'pv') AS view_count, count(*) FILTER (behavior = 'buy') AS buy_count
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY t) AS visit
    FROM (SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS pause FROM actions)
)
GROUP BY user_id, visit
