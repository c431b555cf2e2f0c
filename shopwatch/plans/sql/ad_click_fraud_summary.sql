SELECT ad_id, ts::DATE AS event_date, count(*) AS click_count,
    count(DISTINCT user_id) AS user_count, count(*) FILTER (click_no <= 100) AS billable_clicks,
    count(*) FILTER (click_no > 100) AS dropped_clicks,
    count(*) FILTER (click_no = 101) AS blacklisted_users,
    dropped_clicks / click_count AS dropped_share
FROM clicks
GROUP BY ad_id, event_date
