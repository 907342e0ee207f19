SELECT
    msg_partition,
    count(*) AS records,
    count(*) / (SELECT count(*) FROM event_log) AS record_share,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) - count(msg_key) AS keyless,
    count(DISTINCT msg_key) AS distinct_keys,
    first(hex(msg_key) ORDER BY with_key DESC, hex(msg_key)) AS top_key_hex,
    max(with_key) AS top_key_records,
    max(in_second) AS peak_per_second
FROM (
    SELECT
        *,
        count(msg_key) OVER (PARTITION BY msg_partition, msg_key) AS with_key,
        count(*) OVER (PARTITION BY msg_partition, date_trunc('second', appended_at)) AS in_second
    FROM event_log
)
GROUP BY msg_partition
