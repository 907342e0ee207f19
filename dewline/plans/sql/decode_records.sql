-- uses: event_documents
SELECT
    msg_partition,
    msg_offset,
    CASE
        WHEN msg_value IS NULL THEN 'null_value' WHEN text IS NULL THEN 'not_utf8' WHEN document IS NULL THEN 'not_json'
        ELSE 'ok'
    END AS status,
    CASE
        WHEN json_type(document) = 'VARCHAR' THEN 'string'
        WHEN json_type(document) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(document))
    END AS json_type,
    CASE WHEN json_type(document) = 'OBJECT' THEN list_unique(json_keys(document))::INT END AS field_count,
    octet_length(msg_value) AS value_bytes
FROM event_documents
