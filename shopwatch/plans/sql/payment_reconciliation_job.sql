SELECT p.arrival_no AS pay_arrival_no, r.arrival_no AS receipt_arrival_no,
    coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.ts AS pay_ts, r.pay_channel,
    r.ts AS receipt_ts,
    CASE WHEN r.ts IS NULL THEN 'unmatched_pay' WHEN p.ts IS NULL THEN 'unmatched_receipt'
        ELSE 'matched' END AS status
FROM payments p FULL JOIN receipts r ON p.tx_id = r.tx_id AND r.t BETWEEN p.t - 5 AND p.t + 5
