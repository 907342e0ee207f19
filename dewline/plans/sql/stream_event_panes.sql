-- uses: event_panes, arrivals
SELECT timing, changelog_key, result.*
FROM (
    SELECT if(appended_at < window_end, 'early', 'late') AS timing, changelog_key, result
    FROM event_panes
    WHERE NOT expired
    UNION ALL
    SELECT 'on_time', changelog_key, arg_max(result, n)
    FROM event_panes
    WHERE appended_at < window_end AND window_end <= (SELECT max(appended_at) FROM arrivals)
    GROUP BY changelog_key
)
