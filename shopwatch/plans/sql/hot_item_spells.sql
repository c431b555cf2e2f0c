SELECT item_id, make_timestamp(min(e) * 1000000) AS first_window_end,
    make_timestamp(max(e) * 1000000) AS last_window_end,
    min(rank) AS best_rank, max(view_count) AS peak_views
FROM (
    SELECT *, e - 5 * row_number() OVER (PARTITION BY item_id ORDER BY e) AS spell
    FROM item_rankings
)
GROUP BY item_id, spell
