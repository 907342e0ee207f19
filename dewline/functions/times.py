"""Helpers for parsing, formatting and bucketing timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    lit,
    pmod,
    regexp_replace,
    replace,
    timestamp_micros,
    unix_micros,
    when,
)

from dewline.functions.columns import to_column

MICROS_PER_SECOND = 1_000_000
MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400

# ISO-8601 timestamp components, each in either extended or basic format.
_DATE = r"(?!0000)(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
_TIME = r"(?<hour>\d\d)(?<colon>:?)(?<minute>\d\d)(?:\k<colon>(?<second>\d\d)(?:[.,](?<part>\d+))?)?"
_ZONE = r"(?<zone>Z|[+-]\d\d(?:(?::\d\d){1,2}|(?:\d\d){1,2})?)"
_ZONED_TIME = rf"\A{_DATE}[T ]{_TIME}{_ZONE}\z"
_NORMALIZED_TIME_TEMPLATE = (
    "${year}-${month}-${day}T${hour}:${minute}:${second}.${part}0${zone}"
)
_WINDOW_BOUND = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+00:00\z"

# Matches timestamps that are guaranteed to be valid and that Spark can cast without normalization.
_NON_LEAP_MONTH_DAY = r"(?:0[1-9]|1[012])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[012])-(?:29|30)|(?:0[13578]|1[02])-31"
_VALID_DATE = (
    rf"(?:20\d\d-(?:{_NON_LEAP_MONTH_DAY})|20(?:[02468][048]|[13579][26])-02-29)"
)
VALID_TIMESTAMP = rf"{_VALID_DATE}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?(?:Z|[+-](?:0\d|1[0-4]):[0-5]\d)"


def parse_zoned_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or a numeric offset, truncated to microseconds. Return null if invalid."""
    normalized = replace(
        regexp_replace(text, _ZONED_TIME, _NORMALIZED_TIME_TEMPLATE),
        lit(":."),
        lit(":00."),
    )
    castable = when(text.rlike(rf"\A{VALID_TIMESTAMP}\z"), text).when(
        text.rlike(_ZONED_TIME), normalized
    )
    return castable.try_cast("timestamp")


def is_naive_timestamp(text: Column) -> Column:
    """Check whether the text is a valid ISO-8601 date or datetime without a time zone."""
    utc_suffix = when(text.rlike("[T ]"), "Z").otherwise("T00:00Z")
    return parse_zoned_time(concat(text, utc_suffix)).isNotNull()


def format_event_time(timestamp: Column | str) -> Column:
    """Format a timestamp truncated to milliseconds, e.g. ``2025-01-31T08:05:09.120Z``."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")


def format_window_bound(timestamp: Column | str) -> Column:
    """Format a timestamp as a window bound, e.g. ``2025-01-31T08:05:00+00:00``."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ssxxx")


def parse_window_bound(text: Column | str) -> Column:
    """Parse the output of ``format_window_bound``. Return null for other formats or invalid timestamps."""
    text = to_column(text)
    return when(text.rlike(_WINDOW_BOUND), text.try_cast("timestamp"))


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned interval of length ``seconds``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds`` to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole microseconds."""
    return unix_micros(end) - unix_micros(start)
