SELECT r.arrival_no, r.tx_id, r.pay_channel, r.ts AS receipt_ts,
    first(p.ts ORDER BY abs(r.t - p.t), p.t) AS nearest_pay_ts
FROM receipts r LEFT JOIN payments p ON p.tx_id = r.tx_id
GROUP BY ALL
HAVING coalesce(min(abs(r.t - p.t)) > 5, true)
