SELECT arrival_no,
    numbers[1] AS user_id,
    numbers[2] AS ad_id,
    texts[3] AS province,
    texts[4] AS city,
    ts, ts::DATE AS event_date
FROM good_lines
WHERE feed = 'ad_clicks'
