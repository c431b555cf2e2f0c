SELECT arrival_no AS first_arrival_no, user_id, ts AS first_fail_ts,
    lead(user_id) OVER feed AS last_user_id, lead(ts) OVER feed AS last_fail_ts
FROM logins
WINDOW feed AS (ORDER BY t, arrival_no)
QUALIFY event_type = 'fail' AND lead(event_type) OVER feed = 'fail' AND lead(t) OVER feed - t < 2
