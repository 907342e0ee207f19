-- The fields of every object and of its payload. Of a repeated name the last counts.
-- uses: event_documents
WITH top AS (
    SELECT msg_partition, msg_offset, appended_at, 'event' AS scope, field.key AS name, field.type, field.value
    FROM (SELECT * FROM event_documents WHERE json_type(document) = 'OBJECT'), json_each(document) AS field
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset, field.key ORDER BY field.id DESC) = 1
),
nested AS (
    SELECT msg_partition, msg_offset, appended_at, 'payload' AS scope, field.key AS name, field.type, field.value
    FROM (SELECT * FROM top WHERE name = 'payload' AND type = 'OBJECT') AS payload, json_each(payload.value) AS field
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset, field.key ORDER BY field.id DESC) = 1
)
SELECT
    * EXCLUDE (type, value),
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type)
    END AS type,
    value ->> '$' AS text
FROM (FROM top UNION ALL FROM nested)
