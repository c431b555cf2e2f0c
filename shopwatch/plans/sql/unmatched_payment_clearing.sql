SELECT p.arrival_no, p.order_id, p.tx_id, p.ts AS pay_ts,
    CASE WHEN l.ts IS NULL THEN 'open' ELSE 'cleared' END AS status,
    l.ts AS receipt_ts, l.texts[2] AS pay_channel
FROM payments p
ANTI JOIN receipts r ON r.tx_id = p.tx_id
LEFT JOIN good_lines l ON l.feed = 'pay_receipts' AND l.texts[1] = p.tx_id
QUALIFY row_number() OVER (PARTITION BY p.arrival_no ORDER BY l.ts, l.arrival_no) = 1
