-- Event records with their value as text, and as a document if that text is exactly one JSON value.
-- DuckDB also accepts trailing commas and any spelling of NaN and infinity, so those are ruled out by pattern.
SELECT
    msg_partition,
    msg_offset,
    make_timestamp(epoch_us(appended_at)) AS appended_at,
    msg_key,
    msg_value,
    text,
    CASE
        WHEN json_valid(text) AND NOT regexp_matches(
            regexp_replace(text, '"([^"\\]|\\.)*"|-?Infinity', '0', 'g'), ',\s*[]}]|-NaN|(?i:inf)|n[aA][nN]|NA|Nan'
        ) THEN text
    END AS document
FROM (SELECT *, try(decode(msg_value)) AS text FROM event_log)
