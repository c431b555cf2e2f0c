SELECT make_timestamp(e * 1000000) AS window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM (SELECT user_id, t // 5 * 5 + unnest(range(5, 3601, 5)) AS e FROM views)
GROUP BY e
