-- Every event record with the first rule that it breaks and its typed values.
-- uses: event_documents, event_fields
WITH pieces AS (
    SELECT *, regexp_extract(
        CASE WHEN type = 'string' THEN text END,
        '^(\d{4}-\d\d-\d\d|\d{8})(?:[T ](\d\d:\d\d|\d{4}|(?:\d\d:\d\d:\d\d|\d{6})(?:[.,]\d+)?)'
            || '(Z|[+-]\d\d(?::?\d\d)?)?)?$',
        ['day', 'clock', 'zone']
    ) AS iso
    FROM event_fields
),
timed AS (
    SELECT
        *,
        rpad(regexp_replace(iso.clock, '\D', '', 'g'), 12, '0') AS digits,
        rpad(regexp_replace(iso.zone, '\D', '', 'g'), 4, '0') AS shift,
        try_strptime(replace(iso.day, '-', '') || ' ' || digits, '%Y%m%d %H%M%S%f')
            - to_minutes((shift[1:2]::INT * 60 + shift[3:4]::INT) * if(iso.zone LIKE '-%', -1, 1)) AS instant
    FROM pieces
),
fields AS (
    SELECT msg_partition, msg_offset, map(list(scope || '.' || name), list({
        type: type,
        string: CASE WHEN type = 'string' THEN text END,
        instant: instant,
        zoned: iso.zone <> '',
        has_clock: iso.clock <> '',
        number: CASE
            WHEN type = 'boolean' THEN (text = 'true')::INT
            WHEN regexp_full_match(text, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*')
                THEN try_cast(text AS DOUBLE)
        END
    })) AS f
    FROM timed
    GROUP BY ALL
)
SELECT
    event_documents.*,
    f,
    [n FOR n IN ['emitted_at', 'event_id', 'event_time', 'key', 'payload', 'schema_version']
        IF f['event.' || n] IS NULL] AS absent,
    [n FOR n IN ['humidity_pct', 'location', 'sensor_id', 'temperature_c']
        IF f['payload.' || n] IS NULL] AS absent_inside,
    f['event.event_id'].string AS event_id,
    f['payload.sensor_id'].string AS sensor_id,
    f['payload.location'].string AS location_name,
    CASE WHEN f['event.event_time'].zoned THEN f['event.event_time'].instant END AS event_time,
    CASE WHEN f['event.emitted_at'].zoned THEN f['event.emitted_at'].instant END AS emitted_at,
    f['payload.temperature_c'].number AS temperature_c,
    f['payload.humidity_pct'].number AS humidity_pct,
    CASE
        WHEN msg_value IS NULL THEN 'V1'
        WHEN document IS NULL THEN 'V2'
        WHEN json_type(document) <> 'OBJECT' THEN 'V3'
        WHEN len(absent) > 0 THEN 'V4'
        WHEN f['event.payload'].type <> 'object' THEN 'V5'
        WHEN len(absent_inside) > 0 THEN 'V6'
        WHEN event_time IS NULL THEN 'V7'
        WHEN emitted_at IS NULL THEN 'V8'
        WHEN coalesce(event_id, '') = '' THEN 'V9'
        WHEN coalesce(f['event.key'].string, '') = '' THEN 'V10'
        WHEN sensor_id IS DISTINCT FROM f['event.key'].string THEN 'V11'
        WHEN f['event.schema_version'].type = 'string' OR f['event.schema_version'].number IS DISTINCT FROM 1 THEN 'V12'
        WHEN temperature_c IS NULL THEN 'V13'
        WHEN humidity_pct IS NULL THEN 'V14'
    END AS rule
FROM event_documents LEFT JOIN fields USING (msg_partition, msg_offset)
