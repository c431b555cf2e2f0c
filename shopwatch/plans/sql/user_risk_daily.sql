SELECT user_id, ts::DATE AS event_date,
    count(*) FILTER (signal = 'first excess') AS blacklisted_ads,
    count(*) FILTER (signal IN ('first excess', 'excess')) AS dropped_clicks,
    count(*) FILTER (signal = 'warning') AS login_warnings,
    count(*) FILTER (signal = 'pv') AS view_count, count(*) FILTER (signal = 'buy') AS buy_count
FROM (
    SELECT user_id, ts, if(click_no = 101, 'first excess', 'excess') AS signal
    FROM clicks WHERE click_no > 100
    UNION ALL SELECT user_id, last_fail_ts, 'warning' FROM failure_pairs
    UNION ALL SELECT user_id, ts, behavior FROM actions WHERE behavior IN ('pv', 'buy')
)
GROUP BY user_id, event_date
HAVING blacklisted_ads > 0 OR login_warnings > 0
