WITH successes AS (
    SELECT arrival_no, user_id, ip, ts,
        lag(ip) OVER of_user AS previous_ip, lag(ts) OVER of_user AS previous_ts
    FROM logins
    WHERE event_type = 'success' AND ip IS NOT NULL
    WINDOW of_user AS (PARTITION BY user_id ORDER BY attempt_no)
    QUALIFY row_number() OVER (PARTITION BY user_id, ip ORDER BY attempt_no) = 1
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, arrival_no) - 1 AS known_ips
FROM successes
QUALIFY known_ips > 0
