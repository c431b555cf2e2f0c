SELECT window_end, province, row_number() OVER (
    PARTITION BY window_end, province ORDER BY click_count DESC, ad_id
)::INT AS rank, ad_id, click_count, user_count
FROM (
    SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, province, ad_id,
        count(*) AS click_count, count(DISTINCT user_id) AS user_count
    FROM clicks
    WHERE click_no <= 100
    GROUP BY ALL
)
QUALIFY rank <= 3
