SELECT arrival_no, ip, user_id, ts, method, url, ts::DATE AS event_date
FROM requests
