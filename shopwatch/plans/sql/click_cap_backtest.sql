WITH verdicts AS (
    SELECT user_id, max([epoch_s, abusive])[2] AS verdict
    FROM account_reviews
    WHERE abusive IN (0, 1) AND epoch_s IS NOT NULL
    GROUP BY user_id
),
daily AS (
    SELECT user_id, verdict, count(*) AS n
    FROM clicks LEFT JOIN verdicts USING (user_id)
    GROUP BY user_id, verdict, ad_id, t // 86400
)
SELECT cap::INT AS cap, coalesce(sum(n - cap), 0)::BIGINT AS dropped_clicks,
    count(DISTINCT user_id) AS flagged_users,
    count(DISTINCT user_id) FILTER (verdict = 1) AS flagged_abusive,
    count(DISTINCT user_id) FILTER (verdict = 0) AS flagged_innocent,
    flagged_abusive / nullif(flagged_abusive + flagged_innocent, 0) AS "precision",
    flagged_abusive / (SELECT nullif(count(DISTINCT user_id), 0) FROM daily WHERE verdict = 1)
        AS recall
FROM range(1, 201) caps(cap) LEFT JOIN daily ON n > cap
GROUP BY caps.cap
