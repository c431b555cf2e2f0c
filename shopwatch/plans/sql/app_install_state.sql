SELECT user_id, behavior = 'INSTALL' AS installed, channel, ts AS changed_ts,
    count(*) FILTER (behavior = 'INSTALL') OVER (PARTITION BY user_id) AS install_count
FROM messages
WHERE behavior IN ('INSTALL', 'UNINSTALL')
QUALIFY message_no = max(message_no) OVER (PARTITION BY user_id)
