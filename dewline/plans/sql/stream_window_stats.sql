-- uses: event_panes
SELECT changelog_key, result.*
FROM event_panes
WHERE NOT expired
QUALIFY n = max(n) OVER (PARTITION BY changelog_key)
