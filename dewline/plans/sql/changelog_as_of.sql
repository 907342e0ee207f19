-- uses: consume_aggregates
WITH changes AS (
    SELECT
        panes.*,
        make_timestamp(epoch_us(log.appended_at)) AS stored_at,
        lead(stored_at) OVER (PARTITION BY changelog_key ORDER BY msg_offset, msg_partition) AS superseded_at
    FROM consume_aggregates AS panes JOIN aggregate_log AS log USING (msg_partition, msg_offset)
    WHERE status <> 'malformed' AND changelog_key IS NOT NULL
)
SELECT
    * EXCLUDE (status, msg_partition, msg_offset, stored_at, superseded_at),
    msg_partition, msg_offset, stored_at AS appended_at, superseded_at
FROM changes
WHERE stored_at <= coalesce(getvariable('instant'), TIMESTAMP '2025-02-25 00:00:30')
QUALIFY row_number() OVER (PARTITION BY changelog_key ORDER BY msg_offset DESC, msg_partition DESC) = 1
    AND status = 'ok'
