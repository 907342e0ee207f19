-- uses: checked_events
SELECT
    msg_partition,
    date_trunc('minute', appended_at) AS arrival_minute,
    count(*) - count(rule) AS valid_records,
    count(rule) AS rejected_records,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset
FROM checked_events
GROUP BY ALL
