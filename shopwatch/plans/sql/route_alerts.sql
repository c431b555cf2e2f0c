SELECT 'click_blacklist' AS kind, arrival_no, user_id::VARCHAR AS subject, ts
FROM clicks WHERE click_no = 101
UNION ALL
SELECT 'login_failure', last_arrival_no, user_id::VARCHAR, last_fail_ts FROM failure_pairs
UNION ALL
SELECT 'order_timeout', c.arrival_no, c.order_id::VARCHAR, c.ts
FROM order_rows c ANTI JOIN order_rows p
    ON p.order_id = c.order_id AND p.event_type = 'pay' AND p.t BETWEEN c.t AND c.t + 899
WHERE c.event_type = 'create'
UNION ALL
SELECT 'unmatched_pay', p.arrival_no, p.tx_id, p.ts
FROM payments p ANTI JOIN receipts r ON r.tx_id = p.tx_id AND r.t BETWEEN p.t - 5 AND p.t + 5
UNION ALL
SELECT 'unmatched_receipt', r.arrival_no, r.tx_id, r.ts
FROM receipts r ANTI JOIN payments p ON r.tx_id = p.tx_id AND r.t BETWEEN p.t - 5 AND p.t + 5
