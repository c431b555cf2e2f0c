WITH reached AS (
    SELECT user_id, first(channel ORDER BY message_no) FILTER (behavior = 'CLICK') AS channel,
        string_agg(behavior[1], '' ORDER BY message_no) AS initials
    FROM messages
    WHERE behavior IN ('CLICK', 'DOWNLOAD', 'INSTALL', 'UNINSTALL')
    GROUP BY user_id
)
SELECT channel, count(*) AS clicked, count(*) FILTER (initials LIKE '%C%D%') AS downloaded,
    count(*) FILTER (initials LIKE '%C%D%I%') AS installed,
    count(*) FILTER (initials LIKE '%C%D%I%U%') AS uninstalled
FROM reached
WHERE initials LIKE '%C%'
GROUP BY channel
