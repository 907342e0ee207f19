-- uses: latest_aggregates
WITH ending AS (
    SELECT results.*, coalesce(
        CASE WHEN regexp_full_match(window_end, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+00:00')
            THEN try_strptime(window_end, '%Y-%m-%dT%H:%M:%S+00:00')
        END,
        make_timestamp(epoch_us(appended_at))
    ) AS ends_at
    FROM latest_aggregates AS results JOIN aggregate_log USING (msg_partition, msg_offset)
)
SELECT
    changelog_key,
    if(ends_at <= coalesce(getvariable('cut'), TIMESTAMP '2025-02-25 01:00:00'), 'archived', 'live') AS tier,
    * EXCLUDE (changelog_key, msg_partition, msg_offset, ends_at)
FROM ending
