SELECT minute_ts, count(*) AS open_orders, count(*) FILTER (status <> 'paid') AS will_time_out
FROM (
    SELECT *, date_trunc('minute', create_ts) + to_minutes(unnest(range(16))) AS minute_ts
    FROM order_statuses
)
WHERE minute_ts >= create_ts AND minute_ts < create_ts + INTERVAL 900 SECOND
    AND (pay_ts IS NULL OR minute_ts < pay_ts)
GROUP BY minute_ts
