SELECT DISTINCT arrival_no, user_id, behavior, channel, ts, ts::DATE AS event_date
FROM deliveries
