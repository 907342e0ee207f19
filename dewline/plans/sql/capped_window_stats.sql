-- uses: event_panes
SELECT result.*
FROM event_panes
SEMI JOIN (FROM event_log ORDER BY appended_at, msg_partition, msg_offset LIMIT 1000) USING (msg_partition, msg_offset)
QUALIFY n = max(n) OVER (PARTITION BY changelog_key)
