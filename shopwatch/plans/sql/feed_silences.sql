SELECT feed, lag(ts) OVER (PARTITION BY feed ORDER BY ts) AS last_ts, ts AS resumed_ts,
    (epoch_ms(ts) - epoch_ms(last_ts)) // 1000 AS silent_s
FROM feed_rows
QUALIFY epoch_ms(ts) - epoch_ms(last_ts) > 1800000
