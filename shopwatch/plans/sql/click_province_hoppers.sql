SELECT user_id, ts::DATE AS event_date, count(*) AS hops, min(pause) AS fastest_hop_s
FROM (
    SELECT *, lag(province) OVER trail AS came_from, t - lag(t) OVER trail AS pause
    FROM clicks
    WHERE province IS NOT NULL
    WINDOW trail AS (PARTITION BY user_id ORDER BY t, arrival_no)
)
WHERE came_from <> province AND pause < 600
GROUP BY user_id, event_date
