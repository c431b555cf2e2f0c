WITH RECURSIVE links AS (
    SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM login_links a JOIN login_links b USING (ip)
),
reach AS (
    SELECT user_id, user_id AS origin FROM login_links
    UNION
    SELECT b, origin FROM reach JOIN links ON a = user_id WHERE origin < b
),
members AS (
    SELECT user_id, min(origin) AS ring_id FROM reach GROUP BY user_id
),
rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_size, count(DISTINCT ip) AS ring_ips
    FROM members JOIN login_links USING (user_id)
    GROUP BY ring_id
)
SELECT user_id, ring_id, ring_size, ring_ips
FROM members JOIN rings USING (ring_id)
