SELECT feed, wait_s, count(*) FILTER (lag_s > wait_s) AS late_rows,
    late_rows / count(*) AS late_share
FROM (SELECT feed, lag_s, unnest([0, 5, 60, 600, 3600, 21600])::BIGINT AS wait_s FROM feed_rows)
GROUP BY feed, wait_s
