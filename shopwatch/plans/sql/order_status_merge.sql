WITH merged AS (
    SELECT order_id, min(ts) FILTER (event_type = 'create') AS create_ts,
        min(ts) FILTER (event_type = 'pay') AS pay_ts
    FROM (
        SELECT order_id, event_type, ts FROM order_rows
        UNION ALL
        SELECT numbers[1], texts[2], ts FROM good_lines WHERE feed = 'order_events'
    )
    WHERE event_type IN ('create', 'pay')
    GROUP BY order_id
)
SELECT m.*, CASE WHEN m.create_ts IS NULL THEN 'pay_without_create'
    WHEN m.pay_ts IS NULL THEN 'timeout'
    WHEN m.pay_ts < m.create_ts + INTERVAL 900 SECOND THEN 'paid'
    ELSE 'paid_late' END AS status, o.status AS previous_status
FROM merged m LEFT JOIN order_statuses o USING (order_id)
