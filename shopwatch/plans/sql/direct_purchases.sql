SELECT user_id, item_id, arrival_no AS view_arrival_no, ts AS view_ts,
    lead(arrival_no) OVER pair AS buy_arrival_no, lead(ts) OVER pair AS buy_ts
FROM actions
WINDOW pair AS (PARTITION BY user_id, item_id ORDER BY t, arrival_no)
QUALIFY behavior = 'pv' AND lead(behavior) OVER pair = 'buy' AND lead(t) OVER pair - t < 900
