SELECT grain, period_start, count(*) AS pv, count(DISTINCT user_id) AS uv,
    count(*) / count(DISTINCT user_id) AS views_per_visitor
FROM (
    SELECT 'hour' AS grain, date_trunc('hour', ts) AS period_start, user_id FROM views
    UNION ALL SELECT 'day', date_trunc('day', ts), user_id FROM views
    UNION ALL SELECT 'all', NULL, user_id FROM views
)
GROUP BY grain, period_start
