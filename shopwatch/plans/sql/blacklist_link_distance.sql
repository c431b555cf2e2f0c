WITH RECURSIVE links AS (
    SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM login_links a JOIN login_links b USING (ip)
),
reach(user_id, hops, source_user_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM clicks WHERE click_no = 101
    UNION ALL
    SELECT b, min(hops) + 1, min(source_user_id)
    FROM reach JOIN links ON a = user_id
    WHERE b NOT IN (SELECT user_id FROM recurring.reach)
    GROUP BY b
)
SELECT user_id, hops, source_user_id
FROM reach
