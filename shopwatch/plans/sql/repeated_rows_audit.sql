SELECT feed, ts::DATE AS event_date, sum(copies)::BIGINT AS row_count,
    row_count - count(*) AS repeated_rows, repeated_rows / row_count AS repeated_share
FROM (
    SELECT * EXCLUDE (arrival_no, lag_s), count(DISTINCT arrival_no) AS copies
    FROM feed_rows
    GROUP BY ALL
)
GROUP BY feed, event_date
