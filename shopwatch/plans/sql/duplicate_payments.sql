SELECT order_id, tx_id, count(*) AS pay_rows, min(ts) AS first_pay_ts,
    count(*) OVER (PARTITION BY order_id) AS order_tx_count,
    count(*) OVER (PARTITION BY tx_id) AS tx_order_count
FROM payments
WHERE event_type = 'pay'
GROUP BY order_id, tx_id
QUALIFY order_tx_count > 1 OR tx_order_count > 1
