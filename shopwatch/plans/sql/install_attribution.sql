SELECT i.arrival_no, i.user_id, i.ts AS install_ts, c.ts AS click_ts, c.channel AS credited_channel
FROM messages i
LEFT JOIN messages c ON c.user_id = i.user_id AND c.behavior = 'CLICK'
    AND c.message_no < i.message_no AND c.ts >= i.ts - INTERVAL 24 HOUR
WHERE i.behavior = 'INSTALL'
QUALIFY row_number() OVER (PARTITION BY i.arrival_no ORDER BY c.message_no DESC) = 1
