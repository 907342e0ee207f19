WITH documents AS (
    SELECT
        *,
        CASE
            WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') AND NOT regexp_matches(
                regexp_replace(text, '"([^"\\]|\\.)*"|-?Infinity', '0', 'g'), ',\s*[]}]|-NaN|(?i:inf)|n[aA][nN]|NA|Nan'
            ) THEN text
        END AS document
    FROM (SELECT *, try(decode(msg_value)) AS text FROM aggregate_log)
),
members AS (
    SELECT msg_partition, msg_offset, field.key AS name, field.type, field.value ->> '$' AS text
    FROM documents, json_each(document) AS field
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset, field.key ORDER BY field.id DESC) = 1
),
fields AS (
    SELECT
        msg_partition,
        msg_offset,
        map(list(name), list(if(type = 'VARCHAR', text, NULL))) AS strings,
        map(list(name), list(if(type IN ('BIGINT', 'UBIGINT'), text, NULL))) AS integers,
        map(list(name), list(if(type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), text, NULL))) AS numbers
    FROM members
    GROUP BY ALL
)
SELECT
    msg_partition,
    msg_offset,
    CASE WHEN msg_value IS NULL THEN 'deleted' WHEN document IS NULL THEN 'malformed' ELSE 'ok' END AS status,
    try(decode(msg_key)) AS changelog_key,
    strings['sensor_id'] AS sensor_id,
    strings['window_start'] AS window_start,
    strings['window_end'] AS window_end,
    try_cast(integers['count'] AS BIGINT) AS count,
    numbers['avg_temperature_c']::DOUBLE AS avg_temperature_c,
    numbers['max_temperature_c']::DOUBLE AS max_temperature_c,
    numbers['avg_humidity_pct']::DOUBLE AS avg_humidity_pct,
    try_cast(integers['schema_version'] AS INT) AS schema_version
FROM documents LEFT JOIN fields USING (msg_partition, msg_offset)
