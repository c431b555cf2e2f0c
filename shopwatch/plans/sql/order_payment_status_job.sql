SELECT order_id, create_ts, pay_ts, status
FROM order_statuses
