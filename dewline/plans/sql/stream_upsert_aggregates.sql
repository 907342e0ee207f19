-- uses: stored_results, last_changes, latest_aggregates
SELECT *, 'store' AS origin FROM stored_results ANTI JOIN last_changes USING (changelog_key)
UNION ALL
SELECT * EXCLUDE (msg_partition, msg_offset), 'log' FROM latest_aggregates
