-- The last pane or deletion of each changelog key.
-- uses: consume_aggregates
SELECT *
FROM consume_aggregates
WHERE status <> 'malformed' AND changelog_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY changelog_key ORDER BY msg_offset DESC, msg_partition DESC) = 1
