"""DuckDB SQL reference implementations of selected corpus queries, used to compute expected results in tests."""

QUALITY_RULES_SQL = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS five_words
    FROM parts
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five_words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word FROM repeated)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        length(regexp_replace(body, '[^\p{L}\p{M}]+', '', 'g')) AS n_letters,
        length(regexp_replace(body, '\P{Lu}+', '', 'g')) AS n_capitals
    FROM parts LEFT JOIN covered USING (doc_id)
), ledger AS (
    SELECT *,
        (n_words < 10)::BIGINT
        + 2 * (100 * n_repeat_words > 20 * n_words)::BIGINT
        + 4 * (100 * n_symbols > 10 * n_words)::BIGINT
        + 8 * (100 * n_dup_lines > 30 * n_lines)::BIGINT
        + 16 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::BIGINT
        + 32 * (100 * n_letters < 50 * word_chars)::BIGINT
        + 64 * (100 * n_capitals > 60 * n_letters)::BIGINT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    (failures & 3) <> 0 AS base_failed, failures = 0 AS kept, failures, 'v2' AS policy
FROM ledger
"""
