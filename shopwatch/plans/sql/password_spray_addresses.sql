SELECT make_timestamp(e * 1000000) AS window_end, ip,
    count(DISTINCT user_id) FILTER (event_type = 'fail') AS failed_users,
    count(*) FILTER (event_type = 'fail') AS fail_count,
    count(*) FILTER (event_type = 'success') AS success_count
FROM (SELECT *, t // 60 * 60 + unnest(range(60, 601, 60)) AS e FROM logins WHERE ip IS NOT NULL)
GROUP BY e, ip
HAVING failed_users >= 10
