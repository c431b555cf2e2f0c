SELECT make_timestamp((e - 3600) * 1000000) AS window_start,
    make_timestamp(e * 1000000) AS window_end, channel, behavior, count(*) AS event_count
FROM (SELECT *, t // 10 * 10 + unnest(range(10, 3601, 10)) AS e FROM deliveries)
WHERE behavior IS DISTINCT FROM 'UNINSTALL'
GROUP BY e, channel, behavior
