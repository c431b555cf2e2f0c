WITH RECURSIVE sides AS (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY t, is_receipt, arrival_no) AS n
    FROM (
        SELECT tx_id, t, false AS is_receipt, arrival_no FROM payments
        UNION ALL
        SELECT tx_id, t, true, arrival_no FROM receipts WHERE tx_id IS NOT NULL
    )
),
walk AS (
    SELECT *, NULL::BIGINT AS partner FROM sides WHERE n = 1
    UNION ALL
    SELECT s.*, CASE WHEN w.partner IS NULL AND w.is_receipt <> s.is_receipt AND s.t - w.t <= 5
        THEN w.arrival_no END
    FROM walk w JOIN sides s ON s.tx_id = w.tx_id AND s.n = w.n + 1
),
pairs AS (
    SELECT if(is_receipt, partner, arrival_no) AS pay_no,
        if(is_receipt, arrival_no, partner) AS receipt_no
    FROM walk
    WHERE partner IS NOT NULL
)
SELECT p.arrival_no AS pay_arrival_no, r.arrival_no AS receipt_arrival_no,
    coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.ts AS pay_ts, r.pay_channel,
    r.ts AS receipt_ts,
    CASE WHEN r.ts IS NULL THEN 'unmatched_pay' WHEN p.ts IS NULL THEN 'unmatched_receipt'
        ELSE 'matched' END AS status
FROM payments p
LEFT JOIN pairs ON pay_no = p.arrival_no
FULL JOIN receipts r ON receipt_no = r.arrival_no
