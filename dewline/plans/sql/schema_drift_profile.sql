-- uses: event_fields
SELECT
    scope,
    name AS field_name,
    type AS json_type,
    count(*) AS records,
    min(appended_at) AS first_seen,
    max(appended_at) AS last_seen,
    if(
        scope = 'event',
        name IN ('event_id', 'key', 'event_time', 'emitted_at', 'schema_version', 'payload'),
        name IN ('sensor_id', 'location', 'temperature_c', 'humidity_pct')
    ) AS in_contract
FROM event_fields
GROUP BY scope, name, type
