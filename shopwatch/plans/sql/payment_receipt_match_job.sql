SELECT p.arrival_no AS pay_arrival_no, r.arrival_no AS receipt_arrival_no,
    coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.ts AS pay_ts, r.pay_channel,
    r.ts AS receipt_ts
FROM payments p JOIN receipts r ON p.tx_id = r.tx_id AND abs(p.t - r.t) <= 5
