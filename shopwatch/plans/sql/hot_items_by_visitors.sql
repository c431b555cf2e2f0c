SELECT make_timestamp(e * 1000000) AS window_end,
    row_number() OVER (PARTITION BY e ORDER BY count(DISTINCT user_id) DESC, item_id)::INT AS rank,
    item_id, count(DISTINCT user_id) AS visitors, count(*) AS view_count
FROM (
    SELECT v.item_id, v.user_id, v.t // 300 * 300 + unnest(range(300, 3601, 300)) AS e
    FROM views v ANTI JOIN clicks c
        ON c.click_no = 101 AND c.user_id = v.user_id AND c.ts::DATE = v.ts::DATE
)
GROUP BY e, item_id
QUALIFY rank <= 3
