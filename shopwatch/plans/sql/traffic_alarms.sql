WITH regular AS (
    SELECT t // 86400 AS day, min(t) // 3600 AS first_hour
    FROM views
    GROUP BY day
    QUALIFY count(*) >= sum(count(*) * count(*)) OVER () / sum(count(*)) OVER () * 0.05
),
hours AS (
    SELECT hour, count(t) AS pv
    FROM (SELECT day * 24 + unnest(range(24)) AS hour FROM regular)
    LEFT JOIN views ON t // 3600 = hour
    WHERE hour BETWEEN (SELECT min(first_hour) FROM regular) AND (SELECT max(t) // 3600 FROM views)
    GROUP BY hour
),
medians AS (
    SELECT hour % 24 AS clock, median(pv) AS usual FROM hours GROUP BY clock
),
spans AS (
    SELECT hour AS a, hour + 1 AS b FROM hours
    UNION ALL
    SELECT day * 24 + 24,
        coalesce(lead(day * 24) OVER (ORDER BY day), (SELECT max(t) // 3600 + 1 FROM views))
    FROM regular
),
judged AS (
    SELECT a, b, (SELECT count(*) FROM views WHERE t // 3600 BETWEEN a AND b - 1) AS pv,
        (SELECT sum(usual * ((b + 23 - clock) // 24 - (a + 23 - clock) // 24)) FROM medians)
            AS usual_pv
    FROM spans
    WHERE a < b
)
SELECT make_timestamp(b * 3600000000) AS window_end, pv, usual_pv,
    CASE WHEN pv > 2 * usual_pv THEN 'surge' WHEN 2 * pv < usual_pv THEN 'drop' END AS alarm,
    b - a AS hours
FROM judged
WHERE alarm IS NOT NULL AND abs(pv - usual_pv) >= 50
