SELECT make_timestamp(e * 1000000) AS window_end, province, count(*) AS click_count
FROM (SELECT *, t // 5 * 5 + unnest(range(5, 3601, 5)) AS e FROM clicks)
WHERE click_no <= 100
GROUP BY e, province
