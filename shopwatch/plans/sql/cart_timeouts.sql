SELECT c.arrival_no AS cart_arrival_no, c.user_id, c.item_id, c.ts AS cart_ts,
    b.arrival_no AS buy_arrival_no, b.ts AS buy_ts,
    CASE WHEN b.ts IS NULL THEN 'timeout' ELSE 'matched' END AS status
FROM actions c
LEFT JOIN actions b ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.behavior = 'buy'
    AND (b.t, b.arrival_no) > (c.t, c.arrival_no) AND b.t < c.t + 900
WHERE c.behavior = 'cart'
QUALIFY row_number() OVER (PARTITION BY c.arrival_no ORDER BY b.t, b.arrival_no) = 1
