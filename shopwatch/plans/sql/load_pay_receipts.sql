SELECT arrival_no,
    texts[1] AS tx_id,
    texts[2] AS pay_channel,
    ts, ts::DATE AS event_date
FROM good_lines
WHERE feed = 'pay_receipts'
