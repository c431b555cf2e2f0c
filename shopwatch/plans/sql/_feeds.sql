-- The cleaned feeds. t is event time in epoch seconds, and ts the same as a timestamp.
WITH actions AS (
    SELECT arrival_no, user_id, item_id, category_id,
        nullif(regexp_replace(behavior, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS behavior,
        epoch_s AS t, make_timestamp(epoch_s * 1000000) AS ts
    FROM user_actions
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
        AND epoch_s IS NOT NULL
),
views AS (
    SELECT * FROM actions WHERE behavior = 'pv'
),
hashed_views AS (
    SELECT *, list_reduce(
        [ascii(c)::BIGINT FOR c IN string_split(user_id::VARCHAR, '')],
        lambda hash, code: (hash * 61 + code) % 536870912
    ) AS bit
    FROM views
),
item_rankings AS (
    SELECT e, item_id, count(*) AS view_count,
        row_number() OVER (PARTITION BY e ORDER BY count(*) DESC, item_id)::INT AS rank
    FROM (SELECT item_id, t // 5 * 5 + unnest(range(5, 3601, 5)) AS e FROM views)
    GROUP BY e, item_id
    QUALIFY rank <= 3
),
clicks AS (
    SELECT arrival_no, user_id, ad_id,
        nullif(regexp_replace(province, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS province,
        nullif(regexp_replace(city, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS city,
        epoch_s AS t, make_timestamp(epoch_s * 1000000) AS ts,
        row_number() OVER (
            PARTITION BY user_id, ad_id, epoch_s // 86400 ORDER BY epoch_s, arrival_no
        ) AS click_no
    FROM ad_clicks
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL
),
logins AS (
    SELECT arrival_no, user_id,
        nullif(regexp_replace(ip, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS ip,
        nullif(regexp_replace(event_type, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS event_type,
        epoch_s AS t, make_timestamp(epoch_s * 1000000) AS ts,
        row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, arrival_no) AS attempt_no
    FROM login_events
    WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
),
failure_pairs AS (
    SELECT a.user_id, a.arrival_no AS first_arrival_no, a.ip AS first_ip, a.ts AS first_fail_ts,
        b.arrival_no AS last_arrival_no, b.ip AS last_ip, b.ts AS last_fail_ts
    FROM logins a JOIN logins b ON a.user_id = b.user_id AND a.attempt_no + 1 = b.attempt_no
    WHERE a.event_type = 'fail' AND b.event_type = 'fail' AND b.t - a.t < 2
),
login_links AS (
    SELECT DISTINCT user_id, ip FROM logins WHERE event_type = 'success' AND ip IS NOT NULL
),
order_rows AS (
    SELECT arrival_no, order_id,
        nullif(regexp_replace(event_type, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS event_type,
        nullif(regexp_replace(tx_id, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS tx_id,
        epoch_s AS t, make_timestamp(epoch_s * 1000000) AS ts
    FROM order_events
    WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL
),
order_statuses AS (
    SELECT order_id,
        min(ts) FILTER (event_type = 'create') AS create_ts,
        min(ts) FILTER (event_type = 'pay') AS pay_ts,
        CASE WHEN create_ts IS NULL THEN 'pay_without_create'
            WHEN pay_ts IS NULL THEN 'timeout'
            WHEN pay_ts < create_ts + INTERVAL 900 SECOND THEN 'paid'
            ELSE 'paid_late' END AS status
    FROM order_rows
    WHERE event_type IN ('create', 'pay')
    GROUP BY order_id
),
payments AS (
    SELECT * FROM order_rows WHERE tx_id IS NOT NULL
),
receipts AS (
    SELECT arrival_no,
        nullif(regexp_replace(tx_id, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS tx_id,
        nullif(regexp_replace(pay_channel, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS pay_channel,
        epoch_s AS t, make_timestamp(epoch_s * 1000000) AS ts
    FROM pay_receipts
    WHERE epoch_s IS NOT NULL
),
deliveries AS (
    SELECT arrival_no, user_id, behavior, channel,
        epoch_ms // 1000 AS t, make_timestamp(epoch_ms * 1000) AS ts
    FROM app_marketing
    WHERE epoch_ms IS NOT NULL
),
messages AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, arrival_no) AS message_no
    FROM (SELECT DISTINCT * FROM deliveries WHERE user_id IS NOT NULL)
),
log_tokens AS (
    SELECT arrival_no, [
        nullif(regexp_replace(token, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '')
        FOR token IN string_split(line, ' ')
    ] AS tokens
    FROM access_log
),
requests AS (
    SELECT arrival_no, tokens[1] AS ip, tokens[2] AS user_id,
        try_strptime(tokens[4], '%d/%m/%Y:%H:%M:%S') AS ts,
        tokens[6] AS method, tokens[7] AS url, epoch(ts)::BIGINT AS t
    FROM log_tokens
    WHERE strftime(ts, '%d/%m/%Y:%H:%M:%S') = tokens[4] AND url IS NOT NULL
),
-- All feeds together. lag_s is how far a row is behind the newest one before it.
feed_rows AS (
    SELECT *, epoch(max(ts) OVER (PARTITION BY feed ORDER BY arrival_no) - ts) AS lag_s
    FROM (
        SELECT 'user_actions' AS feed, * FROM actions
        UNION ALL BY NAME SELECT 'ad_clicks' AS feed, * EXCLUDE (click_no) FROM clicks
        UNION ALL BY NAME SELECT 'login_events' AS feed, * EXCLUDE (attempt_no) FROM logins
        UNION ALL BY NAME SELECT 'order_events' AS feed, * FROM order_rows
        UNION ALL BY NAME SELECT 'pay_receipts' AS feed, * FROM receipts
        UNION ALL BY NAME SELECT 'access_log' AS feed, * FROM requests
        UNION ALL BY NAME SELECT 'app_marketing' AS feed, * FROM deliveries
    )
),
-- Each request in each of its windows, which end at e. clock is the newest time before it.
request_windows AS (
    SELECT *, t - (t % 5 + 5) % 5 + unnest(range(5, 601, 5)) AS e
    FROM (
        SELECT *, max(t) OVER (
            ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS clock
        FROM requests
    )
),
-- The delivered lines with their fields as text and as numbers, and where numbers must be.
line_fields AS (
    SELECT *, [
        nullif(regexp_replace(field, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '')
        FOR field IN string_split(line, ',')
    ] AS texts,
    [TRY_CAST(regexp_extract(field, '^[+-]?[0-9]+$') AS BIGINT) FOR field IN texts] AS numbers,
    CASE feed WHEN 'user_actions' THEN [1, 2, 3, 5] WHEN 'ad_clicks' THEN [1, 2, 5]
        WHEN 'login_events' THEN [1, 4] WHEN 'order_events' THEN [1, 4]
        WHEN 'pay_receipts' THEN [3] END AS numeric_fields
    FROM feed_lines
),
checked_lines AS (
    SELECT *, CASE WHEN numeric_fields IS NULL THEN 'unknown_feed'
        WHEN line IS NULL OR regexp_full_match(line, '[\x00- ]*') THEN 'empty'
        WHEN len(texts) < numeric_fields[-1] THEN 'too_few_fields'
        WHEN list_count(list_select(numbers, numeric_fields)) < len(numeric_fields)
            THEN 'bad_number'
        WHEN numbers[numeric_fields[-1]] NOT BETWEEN 0 AND 253402300799 THEN 'bad_time'
        END AS reason,
        CASE WHEN reason IS NULL THEN make_timestamp(numbers[numeric_fields[-1]] * 1000000)
        END AS ts
    FROM line_fields
),
good_lines AS (
    SELECT * FROM checked_lines WHERE reason IS NULL
)
