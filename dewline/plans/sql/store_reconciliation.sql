-- uses: stored_results, last_changes
SELECT
    changelog_key,
    CASE
        WHEN log.status IS NULL THEN 'store_only'
        WHEN store.changelog_key IS NULL THEN 'missing'
        WHEN log.status = 'deleted' THEN 'deleted'
        WHEN changelog_key IN (
            SELECT changelog_key
            FROM (FROM stored_results INTERSECT SELECT * EXCLUDE (msg_partition, msg_offset, status) FROM last_changes)
        ) THEN 'equal'
        ELSE 'stale'
    END AS status,
    store.count AS store_count,
    log.count AS log_count
FROM stored_results AS store FULL JOIN last_changes AS log USING (changelog_key)
WHERE store.changelog_key IS NOT NULL OR log.status = 'ok'
