WITH numbered AS (
    SELECT *, attempt_no - row_number() OVER (PARTITION BY user_id ORDER BY attempt_no) AS run,
        arrival_no IN (SELECT last_arrival_no FROM failure_pairs) AS follows_quickly
    FROM logins
    WHERE event_type = 'fail'
),
quick_runs AS (
    SELECT user_id, max(attempt_no) AS last_no, max(t) AS last_t, min(ts) AS first_fail_ts,
        count(*) AS fail_count
    FROM numbered
    GROUP BY user_id, run
    HAVING bool_or(follows_quickly)
)
SELECT l.arrival_no, l.user_id, l.ip, l.ts, first_fail_ts, fail_count
FROM quick_runs r JOIN logins l ON l.user_id = r.user_id AND l.attempt_no = r.last_no + 1
WHERE l.event_type = 'success' AND l.t - r.last_t <= 60
