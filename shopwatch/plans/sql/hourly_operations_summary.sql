SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
    count(*) FILTER (kind = 'view') AS pv, count(DISTINCT viewer) AS uv,
    count(*) FILTER (kind = 'marketing') AS marketing_events,
    count(*) FILTER (kind = 'click') AS billable_clicks,
    count(*) FILTER (kind = 'fail') AS failed_logins,
    count(*) FILTER (kind IN ('paid', 'paid_late', 'timeout')) AS orders_created,
    count(*) FILTER (kind = 'paid') AS orders_paid
FROM (
    SELECT ts, 'view' AS kind, user_id AS viewer FROM views
    UNION ALL
    SELECT ts, 'marketing', NULL FROM deliveries WHERE behavior IS DISTINCT FROM 'UNINSTALL'
    UNION ALL SELECT ts, 'click', NULL FROM clicks WHERE click_no <= 100
    UNION ALL SELECT ts, 'fail', NULL FROM logins WHERE event_type = 'fail'
    UNION ALL SELECT create_ts, status, NULL FROM order_statuses WHERE create_ts IS NOT NULL
)
GROUP BY ALL
