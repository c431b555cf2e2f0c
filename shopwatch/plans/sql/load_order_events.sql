SELECT arrival_no,
    numbers[1] AS order_id,
    texts[2] AS event_type,
    texts[3] AS tx_id,
    ts, ts::DATE AS event_date
FROM good_lines
WHERE feed = 'order_events'
