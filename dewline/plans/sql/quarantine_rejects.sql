-- uses: checked_events
SELECT
    msg_partition,
    msg_offset,
    rule,
    CASE
        WHEN rule = 'V1' THEN 'Kafka value is null'
        WHEN rule = 'V2' THEN 'invalid JSON'
        WHEN rule = 'V3' THEN 'event must be a JSON object'
        WHEN rule = 'V4' THEN 'missing fields: [''' || array_to_string(absent, ''', ''') || ''']'
        WHEN rule = 'V5' THEN 'payload must be an object'
        WHEN rule = 'V6' THEN 'missing payload fields: [''' || array_to_string(absent_inside, ''', ''') || ''']'
        WHEN rule = 'V9' THEN 'event_id must be a non-empty string'
        WHEN rule = 'V10' THEN 'key must be a non-empty string'
        WHEN rule = 'V11' THEN 'key must match payload.sensor_id'
        WHEN rule = 'V12' THEN 'unsupported schema_version'
        WHEN rule IN ('V13', 'V14') THEN 'not a number'
        WHEN bad_time.type <> 'string' THEN 'timestamp must be a string'
        WHEN bad_time.instant IS NOT NULL THEN 'timestamp must include timezone'
        ELSE 'invalid timestamp'
    END AS reason,
    hex(msg_value) AS raw_hex
FROM (SELECT *, f[if(rule = 'V7', 'event.event_time', 'event.emitted_at')] AS bad_time FROM checked_events)
WHERE rule IS NOT NULL
