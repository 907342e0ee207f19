-- uses: consume_aggregates
WITH panes AS (
    SELECT
        changelog_key,
        make_timestamp(epoch_us(appended_at)) AS published_at,
        if(len(window_end) = 25, try_strptime(window_end, '%Y-%m-%dT%H:%M:%S+00:00'), NULL) AS ends_at,
        row_number() OVER in_order AS place,
        {n: count, t: avg_temperature_c, peak: max_temperature_c, h: avg_humidity_pct} AS result,
        place > 1 AND result IS DISTINCT FROM lag(result) OVER in_order AS revised
    FROM consume_aggregates JOIN aggregate_log USING (msg_partition, msg_offset)
    WHERE status = 'ok' AND changelog_key IS NOT NULL
    WINDOW in_order AS (PARTITION BY changelog_key ORDER BY msg_offset, msg_partition)
)
SELECT
    changelog_key,
    count(*) AS panes,
    count(*) FILTER (revised) AS revisions,
    count(*) FILTER (revised AND published_at >= ends_at) AS late_revisions,
    arg_min(published_at, place) AS first_at,
    arg_max(published_at, place) FILTER (revised OR place = 1) AS settled_at
FROM panes
GROUP BY changelog_key
