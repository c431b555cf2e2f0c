SELECT window_end, strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) || string_agg(
    'No' || rank || ': item=' || item_id || ' views=' || view_count, chr(10) ORDER BY rank
) AS report
FROM (
    SELECT make_timestamp(e * 1000000) AS window_end, item_id, count(*) AS view_count,
        row_number() OVER (PARTITION BY e ORDER BY count(*) DESC, item_id) AS rank
    FROM (SELECT item_id, t // 300 * 300 + unnest(range(300, 3601, 300)) AS e FROM views)
    GROUP BY e, item_id
)
WHERE rank <= 3
GROUP BY window_end
