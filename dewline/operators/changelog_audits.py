"""Audit a published changelog and the serving table derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    struct,
    when,
)

from dewline.functions.columns import total
from dewline.functions.identifiers import changelog_key
from dewline.functions.numbers import all_finite
from dewline.functions.times import add_seconds, floor_time, parse_window_bound
from dewline.operators.changelog import is_deletion, get_latest_changes
from dewline.operators.sequences import SkewAwareWindow, previous_value
from dewline.operators.windows import DEFAULT_POLICY, WindowPolicy
from dewline.schemas import (
    AGGREGATE_FIELDS,
    LOG_ORDER,
    POSITION_COLUMNS,
    SCHEMA_VERSION,
    STATISTIC_COLUMNS,
)
from dewline.sources.storage import materialize


def find_contract_violations(
    panes: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row for each output contract violation in each decoded record."""
    validated = materialize(
        panes.select(
            *POSITION_COLUMNS,
            "changelog_key",
            "count",
            _record_violations(policy).alias("problems"),
        )
    )
    record_violations = validated.select(
        *POSITION_COLUMNS, explode("problems").alias("problem"), "changelog_key"
    )
    counts = validated.dropna(subset=["changelog_key", "count"])
    with_previous = SkewAwareWindow(counts, ["changelog_key"], LOG_ORDER).scan(
        counts, before=previous_value("count")
    )
    count_decreases = with_previous.filter(col("count") < col("before"))
    return record_violations.unionByName(
        count_decreases.select(
            *POSITION_COLUMNS, lit("count_fell").alias("problem"), "changelog_key"
        )
    )


def _record_violations(policy: WindowPolicy) -> Column:
    """Return an array of the violations that can be detected from a single record."""
    start = parse_window_bound("window_start")
    end = parse_window_bound("window_end")
    is_valid_window = (start == floor_time(start, policy.window_s)) & (
        end == add_seconds(start, policy.window_s)
    )
    checks = {
        "no_key": isnull("changelog_key"),
        "malformed": col("status") == "malformed",
        "missing_field": (col("status") == "ok")
        & greatest(*map(isnull, AGGREGATE_FIELDS)),
        "key_mismatch": col("changelog_key") != changelog_key(),
        "bad_window": isnotnull("window_start")
        & isnotnull("window_end")
        & ~is_valid_window.eqNullSafe(True),
        "bad_version": col("schema_version") != SCHEMA_VERSION,
        "not_finite": ~all_finite(*STATISTIC_COLUMNS),
    }
    return array_compact(
        array(*[when(condition, violation) for violation, condition in checks.items()])
    )


def compute_update_stats(panes: DataFrame) -> DataFrame:
    """Return each key's pane, revision and late revision (after window end) counts, and first and last change times."""
    published = materialize(
        panes.filter((col("status") == "ok") & isnotnull("changelog_key")).select(
            "changelog_key",
            *LOG_ORDER,
            "appended_at",
            (col("appended_at") >= parse_window_bound("window_end")).alias("after_end"),
            struct("count", *STATISTIC_COLUMNS).alias("result"),
        )
    )
    with_previous = SkewAwareWindow(published, ["changelog_key"], LOG_ORDER).scan(
        published, before=previous_value("result")
    )
    is_first = isnull("before")
    is_revision = col("result") != col("before")
    return with_previous.groupBy("changelog_key").agg(
        count("*").alias("panes"),
        count_if(is_revision).alias("revisions"),
        count_if(is_revision & col("after_end")).alias("late_revisions"),
        F.max(when(is_first, col("appended_at"))).alias("first_at"),
        max_by("appended_at", when(is_first | is_revision, struct(*LOG_ORDER))).alias(
            "settled_at"
        ),
    )


def reconcile(stored_results: DataFrame, panes: DataFrame) -> DataFrame:
    """Compare stored results with the changelog, marking each key as store_only, missing, deleted, equal or stale."""
    result = struct(*AGGREGATE_FIELDS)
    store_df = stored_results.select("changelog_key", result.alias("store"))
    log_df = get_latest_changes(panes).select(
        "changelog_key", is_deletion().alias("deleted"), result.alias("log")
    )
    status = (
        when(isnull("log"), "store_only")
        .when(isnull("store"), "missing")
        .when(col("deleted"), "deleted")
        .when(col("store") == col("log"), "equal")
        .otherwise("stale")
    )
    joined = store_df.join(log_df, "changelog_key", "full").filter(
        isnotnull("store") | ~col("deleted")
    )
    return joined.select(
        "changelog_key",
        status.alias("status"),
        col("store.count").alias("store_count"),
        col("log.count").alias("log_count"),
    )


def compute_compaction_savings(records: DataFrame, compacted: DataFrame) -> DataFrame:
    """Compare record counts and value bytes per partition before and after log compaction."""
    value_bytes = total(length("msg_value"))
    stats_before = records.groupBy("msg_partition").agg(
        count("*").alias("records"),
        count_if(isnull("msg_key")).alias("keyless"),
        value_bytes.alias("bytes_before"),
    )
    stats_after = compacted.groupBy("msg_partition").agg(
        count("*").alias("kept"),
        count_if(isnull("msg_value")).alias("deletions"),
        value_bytes.alias("bytes_after"),
    )
    superseded = (col("records") - col("keyless") - col("kept")).alias("superseded")
    joined = stats_before.join(stats_after, "msg_partition", "left").fillna(0)
    return joined.select(
        "msg_partition",
        "records",
        "keyless",
        superseded,
        "kept",
        "deletions",
        "bytes_before",
        "bytes_after",
    )
