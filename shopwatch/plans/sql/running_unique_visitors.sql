SELECT arrival_no, user_id, ts, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
    count(*) FILTER (is_new) OVER (PARTITION BY t // 3600 ORDER BY t, arrival_no) AS uv
FROM (
    SELECT *, row_number() OVER (PARTITION BY t // 3600, bit ORDER BY t, arrival_no) = 1 AS is_new
    FROM hashed_views
)
