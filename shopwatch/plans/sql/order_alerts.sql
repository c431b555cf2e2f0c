SELECT order_id, 'timeout' AS status, create_ts + INTERVAL 900 SECOND AS alert_ts
FROM order_statuses WHERE status IN ('timeout', 'paid_late')
UNION ALL
SELECT order_id, 'paid_late', pay_ts FROM order_statuses WHERE status = 'paid_late'
UNION ALL
SELECT order_id, 'pay_without_create', pay_ts
FROM order_statuses WHERE create_ts IS NULL OR create_ts > pay_ts
