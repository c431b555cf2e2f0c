SELECT last_arrival_no AS arrival_no, user_id, first_fail_ts, last_fail_ts,
    'login fail in 2 seconds.' AS message
FROM failure_pairs
