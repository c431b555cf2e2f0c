SELECT item_id, make_timestamp(e * 1000000) AS window_end, count(*) AS view_count
FROM (SELECT item_id, t // 300 * 300 + unnest(range(300, 3601, 300)) AS e FROM views)
GROUP BY item_id, e
