SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, count(DISTINCT bit) AS uv
FROM hashed_views
GROUP BY ALL
