SELECT make_timestamp(s) AS window_start, make_timestamp(s + 3600000000) AS window_end,
    event_type, count(*) AS event_count
FROM (
    SELECT event_type, epoch_us(ts) AS us,
        (epoch_us(ts) // 1500000000 - unnest(range(4))) * 1500000000 AS s
    FROM events
)
WHERE s <= us AND us < s + 3600000000
GROUP BY s, event_type
