SELECT p.arrival_no, p.tx_id, p.order_id, p.ts AS pay_ts,
    first(r.ts ORDER BY abs(r.t - p.t), r.t) AS nearest_receipt_ts
FROM payments p LEFT JOIN receipts r ON p.tx_id = r.tx_id
GROUP BY ALL
HAVING coalesce(min(abs(r.t - p.t)) > 5, true)
