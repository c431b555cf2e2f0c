SELECT arrival_no,
    numbers[1] AS user_id,
    numbers[2] AS item_id,
    numbers[3] AS category_id,
    texts[4] AS behavior,
    ts, ts::DATE AS event_date
FROM good_lines
WHERE feed = 'user_actions'
