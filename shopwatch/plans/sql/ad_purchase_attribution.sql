WITH passed AS (
    SELECT * FROM clicks WHERE click_no <= 100
),
credits AS (
    SELECT b.user_id AS buyer, c.arrival_no AS credited_no
    FROM actions b JOIN passed c ON c.user_id = b.user_id AND b.t BETWEEN c.t AND c.t + 3600
    WHERE b.behavior = 'buy'
    QUALIFY row_number() OVER (PARTITION BY b.arrival_no ORDER BY c.t DESC, c.arrival_no DESC) = 1
)
SELECT ad_id, count(DISTINCT arrival_no) AS click_count, count(buyer) AS purchases,
    count(DISTINCT buyer) AS buyers, count(DISTINCT credited_no) AS converting_clicks
FROM passed LEFT JOIN credits ON credited_no = arrival_no
GROUP BY ad_id
