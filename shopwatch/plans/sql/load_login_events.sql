SELECT arrival_no,
    numbers[1] AS user_id,
    texts[2] AS ip,
    texts[3] AS event_type,
    ts, ts::DATE AS event_date
FROM good_lines
WHERE feed = 'login_events'
