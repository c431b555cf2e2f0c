WITH buys AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS buyers, count(DISTINCT user_id) OVER () AS n
    FROM (SELECT DISTINCT user_id, item_id FROM actions WHERE behavior = 'buy')
)
SELECT a.item_id, b.item_id AS other_item_id, count(*) AS both_buyers,
    a.buyers AS item_buyers, b.buyers AS other_buyers,
    both_buyers / a.buyers AS confidence, confidence * a.n / b.buyers AS lift
FROM buys a JOIN buys b ON a.user_id = b.user_id AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id, a.buyers, b.buyers, a.n
HAVING both_buyers >= greatest(2, a.n / 10000)
