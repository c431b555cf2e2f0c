SELECT v.item_id, count(DISTINCT v.user_id) AS viewers, count(DISTINCT c.user_id) AS carters,
    count(DISTINCT b.user_id) AS buyers, buyers / viewers AS conversion
FROM views v
LEFT JOIN actions c ON c.user_id = v.user_id AND c.item_id = v.item_id AND c.behavior = 'cart'
    AND (c.t, c.arrival_no) > (v.t, v.arrival_no)
LEFT JOIN actions b ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.behavior = 'buy'
    AND (b.t, b.arrival_no) > (c.t, c.arrival_no)
GROUP BY v.item_id
