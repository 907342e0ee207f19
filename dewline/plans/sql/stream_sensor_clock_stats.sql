-- uses: event_panes
SELECT result.*
FROM event_panes
WHERE sensor_clock IS NULL OR sensor_clock < event_panes.window_end + INTERVAL 60 SECOND
QUALIFY n = max(n) OVER (PARTITION BY changelog_key)
