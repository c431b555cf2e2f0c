SELECT window_end, category_id,
    row_number() OVER (shelf ORDER BY view_count DESC, item_id)::INT AS rank,
    item_id, view_count, (sum(view_count) OVER shelf)::BIGINT AS category_views
FROM (
    SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
        category_id, item_id, count(*) AS view_count
    FROM views
    GROUP BY ALL
)
WINDOW shelf AS (PARTITION BY window_end, category_id)
QUALIFY rank <= 3
