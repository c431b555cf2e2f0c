SELECT make_timestamp(e * 1000000) AS window_end,
    row_number() OVER (PARTITION BY e ORDER BY count(*) DESC, page)::INT AS rank,
    page, count(*) AS view_count
FROM (SELECT e, regexp_extract(url, '^[^?#]*') AS page FROM request_windows)
WHERE page <> '' AND NOT regexp_matches(
    translate(page[-4:], 'CSJIOPNGF', 'csjiopngf'), '\.(css|js|ico|png|jpg|gif)$'
)
GROUP BY e, page
QUALIFY rank <= 5
