SELECT window_end, strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) || string_agg(
    'No' || rank || ': url=' || url || ' views=' || view_count, chr(10) ORDER BY rank
) AS report
FROM (
    SELECT make_timestamp(e * 1000000) AS window_end, url, count(*) AS view_count,
        row_number() OVER (PARTITION BY e ORDER BY count(*) DESC, url) AS rank
    FROM request_windows
    GROUP BY e, url
)
WHERE rank <= 5
GROUP BY window_end
