SELECT make_timestamp(e * 1000000) AS window_end,
    row_number() OVER (PARTITION BY e ORDER BY count(*) DESC, url)::INT AS rank,
    url, count(*) AS view_count
FROM request_windows
WHERE clock IS NULL OR clock < e + 61
GROUP BY e, url
QUALIFY rank <= 5
