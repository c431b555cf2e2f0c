WITH gaps AS (
    SELECT r.arrival_no, r.pay_channel, r.ts, min(abs(r.t - p.t)) AS gap
    FROM receipts r LEFT JOIN payments p ON p.tx_id = r.tx_id
    GROUP BY ALL
),
hours AS (
    SELECT pay_channel, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
        count(*) AS receipt_count, count(*) FILTER (gap <= 5) AS matched_count,
        count(*) - count(gap) AS unknown_count,
        list(gap ORDER BY gap) FILTER (gap IS NOT NULL) AS sorted
    FROM gaps
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted), sorted[(len(sorted) + 1) // 2] AS median_gap_s,
    sorted[(95 * len(sorted) + 99) // 100] AS p95_gap_s, sorted[-1] AS max_gap_s
FROM hours
