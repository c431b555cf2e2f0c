SELECT url, make_timestamp(e * 1000000) AS window_end, count(*) AS view_count
FROM request_windows
GROUP BY url, e
