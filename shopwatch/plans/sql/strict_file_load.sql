SELECT feed, file_name, count(*) AS line_count, count(reason) AS bad_count,
    min(arrival_no) FILTER (reason IS NOT NULL) AS first_bad_arrival_no,
    CASE WHEN count(reason) = 0 THEN 'loaded' ELSE 'rejected' END AS status
FROM checked_lines
GROUP BY feed, file_name
