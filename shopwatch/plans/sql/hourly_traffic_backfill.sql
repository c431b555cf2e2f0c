SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
    count(*) AS pv, count(DISTINCT user_id) AS uv,
    count(*) FILTER (is_old) AS previous_pv, count(DISTINCT user_id) FILTER (is_old) AS previous_uv
FROM (
    SELECT user_id, ts, true AS is_old FROM views
    UNION ALL
    SELECT numbers[1], ts, false FROM good_lines WHERE feed = 'user_actions' AND texts[4] = 'pv'
)
GROUP BY ALL
