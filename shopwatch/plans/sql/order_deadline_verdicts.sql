SELECT order_id, create_ts + INTERVAL 900 SECOND AS deadline_ts,
    CASE WHEN pay_ts <= deadline_ts THEN 'paid' ELSE 'timeout' END AS status
FROM order_statuses
WHERE create_ts IS NOT NULL AND (pay_ts IS NULL OR pay_ts >= create_ts)
