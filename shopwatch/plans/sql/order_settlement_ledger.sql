SELECT o.order_id, o.create_ts, o.pay_ts, o.status,
    count(DISTINCT p.tx_id) AS tx_count, count(DISTINCT r.tx_id) AS confirmed_count,
    count(DISTINCT r.tx_id) FILTER (abs(r.t - p.t) <= 5) AS prompt_count
FROM order_statuses o
LEFT JOIN payments p ON p.order_id = o.order_id AND p.event_type = 'pay'
LEFT JOIN receipts r ON r.tx_id = p.tx_id
GROUP BY ALL
