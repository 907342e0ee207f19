"""Encode and decode result changelog panes, and reduce them to the current value per key.

A pane is a window's cumulative result so far. All panes of a window share one key and have upsert semantics:
each replaces the previous one, and a null value (tombstone) deletes the key. Panes are never summed.
"""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    try_subtract,
    when,
)

from dewline.functions.columns import record
from dewline.functions.documents import (
    Tokens,
    integer_value,
    is_object,
    number_value,
    extract_json_fields,
    string_value,
    struct_to_json,
    decode_utf8,
)
from dewline.functions.identifiers import changelog_key
from dewline.functions.layouts import (
    PLAIN_NUMBER,
    PLAIN_TEXT,
    capture_group,
    capture_group_text,
    build_object_pattern,
    with_extracted_values,
)
from dewline.operators.limits import numbered_head
from dewline.operators.selection import last_per_key
from dewline.operators.sequences import SkewAwareWindow, next_value, previous_value
from dewline.schemas import AGGREGATE_FIELDS, LOG_ORDER, POSITION_COLUMNS
from dewline.sources.storage import materialize
from dewline.sources.topics import Encoding

KEYED_AGGREGATE_COLUMNS = ("changelog_key", *AGGREGATE_FIELDS)
PANE_COLUMNS = (*POSITION_COLUMNS, "status", *KEYED_AGGREGATE_COLUMNS)

_SMALL_INTEGER_PATTERN = r"(0|[1-9]\d{0,8})"
_FAST_PATH_PATTERNS = {
    "string": f'"({PLAIN_TEXT})"',
    "double": f"({PLAIN_NUMBER})",
    "bigint": _SMALL_INTEGER_PATTERN,
    "int": _SMALL_INTEGER_PATTERN,
}
_PANE_PATTERN = build_object_pattern(
    {
        name: _FAST_PATH_PATTERNS[data_type]
        for name, data_type in AGGREGATE_FIELDS.items()
    }
)
# Spark quotes non-finite numbers. Quotes inside strings are escaped, so string contents cannot match this.
_QUOTED_NON_FINITE_PATTERN = r'(_c":|_pct":)"(NaN|-?Infinity)"'


def with_changelog_key(aggregates: DataFrame) -> DataFrame:
    """Add ``changelog_key`` as the first column."""
    return aggregates.select(changelog_key().alias("changelog_key"), "*")


def to_changelog_columns(serving_df: DataFrame) -> DataFrame:
    """Map serving table rows to the changelog's key and field names."""
    return with_changelog_key(
        serving_df.withColumnRenamed("event_count", "count").select(*AGGREGATE_FIELDS)
    )


def pane_encoding() -> Encoding:
    """Return the JSON encoding for results, with a stable key, explicit nulls, and unquoted NaN and infinities."""
    value = regexp_replace(
        struct_to_json(struct(*AGGREGATE_FIELDS)), _QUOTED_NON_FINITE_PATTERN, "$1$2"
    )
    return Encoding(changelog_key(), value, current_timestamp())


def decode_panes(records: DataFrame) -> DataFrame:
    """Add ``status`` (ok, deleted or malformed), ``changelog_key`` and the eight result fields.

    Fields that are missing, null or of the wrong JSON type decode to null. Malformed records never raise.
    """
    decoded = with_extracted_values(
        records, _PANE_PATTERN, _fast_path_fields(), _parsed_fields()
    )
    return decoded.withColumn("changelog_key", decode_utf8("msg_key"))


def decode_first_records(records: DataFrame, limit: int) -> DataFrame:
    """Decode and number the first ``limit`` records in log order, or all records if ``limit`` is zero or negative."""
    first_records = numbered_head(records, LOG_ORDER, limit, "message_number")
    return decode_panes(first_records).select("message_number", *PANE_COLUMNS)


def is_change() -> Column:
    """Return whether a decoded record upserts or deletes a key."""
    return (col("status") != "malformed") & isnotnull("changelog_key")


def is_deletion() -> Column:
    return col("status") == "deleted"


def get_latest_changes(panes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest pane or tombstone per key in log order, retaining ``extra_cols``."""
    return last_per_key(
        panes.filter(is_change()).select(*PANE_COLUMNS, *extra_cols),
        ["changelog_key"],
        LOG_ORDER,
    )


def get_current_results(
    records: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the current value and log position of every non-deleted key from raw changelog records.

    Setting ``num_partitions`` repartitions by key first, skipping map-side deduplication. This suits logs with few
    panes per key, such as the streaming job's, which has at most one per key per micro-batch.
    """
    panes = decode_panes(records)
    partitioned = (
        panes.repartition(num_partitions, "changelog_key") if num_partitions else panes
    )
    return (
        get_latest_changes(partitioned)
        .filter(~is_deletion())
        .select(*KEYED_AGGREGATE_COLUMNS, *POSITION_COLUMNS)
    )


def get_results_as_of(records: DataFrame, as_of: datetime) -> DataFrame:
    """Return ``get_current_results`` as of a timestamp (inclusive), with the append time of each key's next change."""
    changes = materialize(
        decode_panes(records).filter(is_change()).select(*PANE_COLUMNS, "appended_at")
    )
    with_next = SkewAwareWindow(changes, ["changelog_key"], LOG_ORDER).scan(
        changes, superseded_at=next_value("appended_at")
    )
    snapshot = get_latest_changes(
        with_next.filter(col("appended_at") <= as_of), "appended_at", "superseded_at"
    )
    return snapshot.filter(~is_deletion()).select(
        *KEYED_AGGREGATE_COLUMNS, *POSITION_COLUMNS, "appended_at", "superseded_at"
    )


def compute_count_deltas(panes: DataFrame) -> DataFrame:
    """Return each record that changes its key's event count, with the delta, for increment-only sinks.

    A tombstone or a pane without a count resets the key to 0, so a key's deltas sum to its current count.
    """
    count = coalesce("count", lit(0)).alias("count")
    counts = materialize(
        panes.filter(is_change()).select(*POSITION_COLUMNS, "changelog_key", count)
    )
    with_previous = SkewAwareWindow(counts, ["changelog_key"], LOG_ORDER).scan(
        counts, before=previous_value("count")
    )
    increment = try_subtract("count", coalesce("before", lit(0)))
    return with_previous.select(*counts.columns, increment.alias("increment")).filter(
        col("increment") != 0
    )


def compact(records: DataFrame) -> DataFrame:
    """Apply log compaction: keep the latest record per key and partition, including tombstones."""
    return last_per_key(
        records.filter(isnotnull("msg_key")),
        ["msg_key", "msg_partition"],
        ["msg_offset"],
    )


@cache
def _fast_path_fields() -> dict[str, Column]:
    fields = {
        name: (
            capture_group_text(group)
            if data_type == "string"
            else capture_group(group).cast(data_type)
        )
        for group, (name, data_type) in enumerate(AGGREGATE_FIELDS.items(), start=1)
    }
    return {"status": lit("ok"), **fields}


@cache
def _parsed_fields() -> Column:
    def parse_token(token: Column, data_type: str) -> Column:
        if data_type == "string":
            return string_value(token)
        return (
            number_value(token)
            if data_type == "double"
            else integer_value(token, data_type)
        )

    def parse_pane(tokens: Tokens) -> Column:
        is_well_formed = is_object(tokens["document"])
        status = (
            when(isnull("msg_value"), "deleted")
            .when(is_well_formed, "ok")
            .otherwise("malformed")
        )
        return record(
            status=status,
            **{
                name: parse_token(tokens[name], data_type)
                for name, data_type in AGGREGATE_FIELDS.items()
            },
        )

    return extract_json_fields("msg_value", list(AGGREGATE_FIELDS), parse_pane)
