SELECT feed, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, count(*) AS row_count,
    count(*) FILTER (lag_s > if(feed = 'login_events', 5, 0)) AS late_rows,
    count(*) FILTER (lag_s > 60) AS over_minute_rows, max(lag_s)::BIGINT AS max_lag_s
FROM feed_rows
WHERE feed NOT IN ('access_log', 'app_marketing')
GROUP BY feed, window_end
