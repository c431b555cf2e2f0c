SELECT user_id, ad_id, ts::DATE AS event_date, ts, 'Click over 100 times today' AS message
FROM clicks
WHERE click_no = 101
