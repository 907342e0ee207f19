-- uses: event_panes
SELECT changelog_key, result.*, n - recovered_count AS live_count, recovered_count
FROM (SELECT *, count(*) OVER (PARTITION BY changelog_key) AS recovered_count FROM event_panes WHERE expired)
WHERE n = final_count
