WITH cohorts AS (
    SELECT user_id, min(ts)::DATE AS cohort_date,
        count(*) OVER (PARTITION BY min(ts)::DATE) AS cohort_size
    FROM views
    GROUP BY user_id
)
SELECT cohort_date, (ts::DATE - cohort_date)::INT AS day_offset,
    count(DISTINCT user_id) AS visitors, cohort_size, visitors / cohort_size AS retention
FROM views JOIN cohorts USING (user_id)
GROUP BY cohort_date, day_offset, cohort_size
