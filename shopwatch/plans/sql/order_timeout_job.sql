SELECT c.arrival_no, c.order_id, c.ts AS create_ts, min(p.ts) AS pay_ts,
    CASE WHEN min(p.ts) IS NULL THEN 'timeout' ELSE 'paid' END AS status
FROM order_rows c
LEFT JOIN order_rows p
    ON p.order_id = c.order_id AND p.event_type = 'pay' AND p.t - c.t BETWEEN 0 AND 899
WHERE c.event_type = 'create'
GROUP BY c.arrival_no, c.order_id, c.ts
