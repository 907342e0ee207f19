-- uses: consume_aggregates
WITH compared AS (
    SELECT
        *,
        try_strptime(window_start, '%Y-%m-%dT%H:%M:00+00:00') AS start,
        lag(count IGNORE NULLS) OVER (PARTITION BY changelog_key ORDER BY msg_offset, msg_partition) AS count_before
    FROM consume_aggregates
),
found AS (
    SELECT msg_partition, msg_offset, unnest([
        if(changelog_key IS NULL, 'no_key', NULL),
        if(status = 'malformed', 'malformed', NULL),
        if(
            status = 'ok' AND sensor_id || window_start || window_end || count || avg_temperature_c
                || max_temperature_c || avg_humidity_pct || schema_version IS NULL,
            'missing_field', NULL
        ),
        if(changelog_key <> sensor_id || '|' || window_start, 'key_mismatch', NULL),
        if(
            window_start || window_end <> coalesce(
                strftime(start, '%Y-%m-%dT%H:%M:%S+00:00')
                    || strftime(start + INTERVAL 60 SECOND, '%Y-%m-%dT%H:%M:%S+00:00'),
                'no such time'
            ),
            'bad_window', NULL
        ),
        if(schema_version <> 1, 'bad_version', NULL),
        if(
            NOT (isfinite(avg_temperature_c) AND isfinite(max_temperature_c) AND isfinite(avg_humidity_pct)),
            'not_finite', NULL
        ),
        if(changelog_key IS NOT NULL AND count < count_before, 'count_fell', NULL)
    ]) AS problem, changelog_key
    FROM compared
)
SELECT * FROM found WHERE problem IS NOT NULL
