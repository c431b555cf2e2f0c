WITH early AS (
    SELECT * FROM order_statuses WHERE create_ts IS NULL OR create_ts > pay_ts
)
SELECT order_id, 1 AS step, 'pay_without_create' AS status, pay_ts AS status_ts FROM early
UNION ALL
SELECT order_id, 2, 'paid', create_ts FROM early WHERE create_ts IS NOT NULL
UNION ALL
SELECT order_id, 1, 'timeout', create_ts + INTERVAL 900 SECOND FROM order_statuses
WHERE status IN ('timeout', 'paid_late')
UNION ALL
SELECT order_id, 2, 'paid_late', pay_ts FROM order_statuses WHERE status = 'paid_late'
UNION ALL
SELECT order_id, 1, 'paid', pay_ts FROM order_statuses WHERE status = 'paid' AND create_ts <= pay_ts
