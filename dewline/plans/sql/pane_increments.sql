-- uses: consume_aggregates
SELECT *, count - lag(count, 1, 0) OVER (PARTITION BY changelog_key ORDER BY msg_offset, msg_partition) AS increment
FROM (
    SELECT msg_partition, msg_offset, changelog_key, coalesce(count, 0) AS count
    FROM consume_aggregates
    WHERE status <> 'malformed' AND changelog_key IS NOT NULL
)
QUALIFY increment <> 0
