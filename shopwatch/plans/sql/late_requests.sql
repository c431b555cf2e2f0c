SELECT arrival_no, url, ts, clock - t AS lag_s,
    count(*) FILTER (clock - e <= 60)::INT AS windows_revised,
    count(*) FILTER (clock - e >= 61)::INT AS windows_missed
FROM request_windows
WHERE clock - e >= 1
GROUP BY ALL
