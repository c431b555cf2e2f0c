SELECT date_trunc('hour', ts) AS window_start,
    date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
    category_id, behavior, count(*) AS event_count
FROM actions
GROUP BY ALL
