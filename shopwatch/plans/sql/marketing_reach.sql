WITH kept AS (
    SELECT * FROM messages WHERE behavior IS DISTINCT FROM 'UNINSTALL'
)
SELECT ts::DATE AS event_date, grain, channel, behavior, count(*) AS event_count,
    count(DISTINCT user_id) AS user_count
FROM (
    SELECT ts, user_id, 'both' AS grain, channel, behavior FROM kept
    UNION ALL SELECT ts, user_id, 'channel', channel, NULL FROM kept
    UNION ALL SELECT ts, user_id, 'behavior', NULL, behavior FROM kept
    UNION ALL SELECT ts, user_id, 'total', NULL, NULL FROM kept
)
GROUP BY ALL
