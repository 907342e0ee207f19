SELECT
    msg_partition,
    count(*) AS records,
    count(*) FILTER (fate = 'keyless') AS keyless,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'kept') AS kept,
    count(*) FILTER (fate = 'kept' AND msg_value IS NULL) AS deletions,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS bytes_before,
    coalesce(sum(octet_length(msg_value)) FILTER (fate = 'kept'), 0)::BIGINT AS bytes_after
FROM (
    SELECT *, CASE
        WHEN msg_key IS NULL THEN 'keyless'
        WHEN msg_offset = max(msg_offset) OVER (PARTITION BY msg_partition, msg_key) THEN 'kept'
        ELSE 'superseded'
    END AS fate
    FROM aggregate_log
)
GROUP BY msg_partition
