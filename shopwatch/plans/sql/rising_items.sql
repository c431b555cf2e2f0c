WITH hours AS (
    SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, item_id, count(*) AS n
    FROM views
    GROUP BY ALL
),
gains AS (
    SELECT a.window_end, a.item_id, a.n AS view_count, coalesce(b.n, 0) AS previous_count,
        a.n - coalesce(b.n, 0) AS gain
    FROM hours a
    LEFT JOIN hours b ON b.item_id = a.item_id AND b.window_end = a.window_end - INTERVAL 1 HOUR
)
SELECT window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id)::INT AS rank,
    item_id, view_count, previous_count, gain
FROM gains
WHERE gain > 0
QUALIFY rank <= 3
