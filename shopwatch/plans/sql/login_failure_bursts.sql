-- Walk each user's attempts, noting for each the time at which the burst open after it began.
WITH RECURSIVE walk AS (
    SELECT user_id, attempt_no, t, ts, if(event_type = 'fail', t, NULL) AS opened,
        attempt_no AS opener
    FROM logins
    WHERE attempt_no = 1
    UNION ALL
    SELECT l.user_id, l.attempt_no, l.t, l.ts,
        CASE WHEN l.event_type = 'fail' THEN if(l.t <= w.opened + 2, w.opened, l.t) END,
        if(l.t <= w.opened + 2, w.opener, l.attempt_no)
    FROM walk w JOIN logins l ON l.user_id = w.user_id AND l.attempt_no = w.attempt_no + 1
)
SELECT user_id, min(ts) AS first_fail_ts, max(ts) AS last_fail_ts, count(*) AS fail_count
FROM walk
GROUP BY user_id, opener
HAVING count(*) >= 2 AND count(opened) = count(*)
