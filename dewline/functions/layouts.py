"""Regex fast path that bypasses the JSON parser for records in their producer's expected layout.

A single regex validates a record and captures its values several times faster than a full JSON parse.
Callers parse all other records in the same pass, so a layout affects only performance, never results.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnull,
    lit,
    regexp_replace,
    split,
    try_parse_json,
    when,
)

from dewline.functions.columns import record, with_struct_fields

# Printable ASCII that needs no escaping in a JSON string. Listed individually, the characters compile to a single
# bitmap lookup, which is measurably faster than ranges.
_UNESCAPED = (
    "["
    + "".join(re.escape(chr(code)) for code in range(32, 127) if chr(code) not in '"\\')
    + "]*"
)
# Limit the number of escapes because the regex engine recurses on each one.
PLAIN_TEXT = (
    rf'(?!"){_UNESCAPED}(?:\\(?:u[0-9a-fA-F]{{4}}|["\\/bfnrt]){_UNESCAPED}){{0,32}}'
)
PLAIN_NUMBER = r"-?(?:0|[1-9]\d{0,30})(?:\.\d{1,30})?"


def build_object_pattern(fields: Mapping[str, str], max_extra_fields: int = 0) -> str:
    """Build a regex for a JSON object with the given fields, in order, each matching its own pattern.

    Up to ``max_extra_fields`` additional fields with plain string or number values may follow.
    """
    known_fields_pattern = ", ?".join(
        f'"{name}": ?{pattern}' for name, pattern in fields.items()
    )
    extra_field_pattern = (
        f', ?"(?!(?:{"|".join(fields)})")\\w+": ?(?:{PLAIN_NUMBER}|"{PLAIN_TEXT}")'
    )
    return (
        r"\{"
        + known_fields_pattern
        + (
            f"(?:{extra_field_pattern}){{0,{max_extra_fields}}}"
            if max_extra_fields
            else ""
        )
        + r"\}"
    )


def with_layout_match(records: DataFrame, layout: str) -> DataFrame:
    """Add a boolean ``usual`` column indicating whether ``msg_value`` fully matches ``layout``.

    This is a separate step because long patterns are fast only with codegen, which JSON parsing disables.
    """
    matches = col("msg_value").cast("string").rlike(rf"\A{layout}\z")
    return with_struct_fields(records, record(usual=matches.eqNullSafe(True)))


def capture_group(group_number: int) -> Column:
    """Return a layout's capture group (1-based), for use in the ``fast_path_columns`` of ``with_extracted_values``."""
    return get("groups", group_number - 1)


def capture_group_text(group_number: int) -> Column:
    """Return the unescaped text of a capture group that matched ``PLAIN_TEXT``."""
    raw_text = capture_group(group_number)
    unescaped = try_parse_json(concat(lit('"'), raw_text, lit('"'))).try_cast("string")
    return when(raw_text.contains("\\"), unescaped).otherwise(raw_text)


def with_extracted_values(
    records: DataFrame,
    layout: str,
    fast_path_columns: Mapping[str, Column],
    fallback: Column,
) -> DataFrame:
    """Add ``fast_path_columns`` where ``msg_value`` matches ``layout``, else the same-named fields of ``fallback``.

    The layout's first capture group must never be empty, and no group may contain a tab.
    """
    replacement = "\t".join(
        f"${index + 1}" for index in range(re.compile(layout).groups)
    )
    delimited_groups = regexp_replace(
        col("msg_value").cast("string"), rf"(?s)\A(?:{layout}\z|.*)", replacement
    )
    groups_df = with_struct_fields(
        records, record(groups=split(delimited_groups, "\t"))
    )
    parsed_df = with_struct_fields(
        groups_df, record(parsed=when(capture_group(1) != "", None).otherwise(fallback))
    )
    # Use a plain projection so that unused columns are pruned and never converted.
    values = {
        name: when(isnull("parsed"), value).otherwise(col("parsed")[name])
        for name, value in fast_path_columns.items()
    }
    return parsed_df.withColumns(values).drop("groups", "parsed")
