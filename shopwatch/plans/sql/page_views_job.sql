SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, count(*) AS pv
FROM views
GROUP BY ALL
