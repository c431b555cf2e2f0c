WITH peaks AS (
    SELECT ip, count(*) AS peak_count, make_timestamp(e * 1000000) AS peak_window_end
    FROM request_windows
    GROUP BY ip, e
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY count(*) DESC, e) = 1
)
SELECT ip, count(*) AS request_count, count(DISTINCT url) AS url_count, peak_count, peak_window_end
FROM requests JOIN peaks USING (ip)
GROUP BY ALL
