"""Queries for publishing to topics and for reading and auditing the result changelog."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2

from dewline.jobs.publishing import (
    SOURCE_HEADERS,
    compact_archive,
    publish_events,
    rekey_events,
    seed_changelog,
)
from dewline.jobs.retention import WindowArchive
from dewline.operators.changelog import (
    KEYED_AGGREGATE_COLUMNS,
    compute_count_deltas,
    get_current_results,
    decode_panes,
    decode_first_records,
    get_results_as_of,
    to_changelog_columns,
)
from dewline.operators.changelog_audits import (
    find_contract_violations,
    reconcile,
    compute_update_stats,
)
from dewline.operators.envelopes import DEFAULT_SEED, unwrap_events
from dewline.operators.routing import with_sensor_position
from dewline.schemas import AGGREGATE_FIELDS, MEASURE_COLUMNS, POSITION_COLUMNS
from dewline.sources.storage import scratch_path, write_table
from dewline.sources.tables import (
    read_changelog_records,
    read_event_records,
    read_table,
)
from dewline.sources.topics import FolderTopic

# Default timestamps for the queries below.
UPLOAD_CUTOFFS = (datetime(2025, 2, 27, tzinfo=UTC), datetime(2025, 3, 1, tzinfo=UTC))
AS_OF_TIME = datetime(2025, 2, 25, 0, 0, 30, tzinfo=UTC)
RETENTION_CUTOFF = datetime(2025, 2, 25, 1, tzinfo=UTC)


def publish_readings(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Publish logger readings as versioned JSON events and read them back from the topic."""
    topic = publish_events(
        read_table(spark, data_dir, "sensor_readings"),
        scratch_path(spark, "publish"),
        seed=seed,
    )
    return unwrap_events(topic.read(spark))


def incremental_publish(
    spark: SparkSession,
    data_dir: str,
    cuts: tuple[datetime, datetime] = UPLOAD_CUTOFFS,
    partitions: int = 3,
) -> DataFrame:
    """Publish uploads in three batches split at the cutoffs, replay the second, and return the topic's events."""
    output_dir = scratch_path(spark, "publish")
    readings = read_table(spark, data_dir, "sensor_readings")
    topic = FolderTopic(f"{output_dir}/events", partitions)
    emitted_at = col("emitted_at")
    between_cutoffs = (emitted_at >= cuts[0]) & (emitted_at < cuts[1])
    for batch_filter in (
        emitted_at < cuts[0],
        between_cutoffs,
        (emitted_at >= cuts[1]) | emitted_at.isNull(),
        between_cutoffs,
    ):
        publish_events(readings.filter(batch_filter), output_dir, topic)
    fields = [
        "event_time",
        "emitted_at",
        "location_name",
        *MEASURE_COLUMNS,
        *POSITION_COLUMNS,
    ]
    events = unwrap_events(topic.read(spark), *POSITION_COLUMNS).select(
        "event_id", "sensor_id", *fields
    )
    return with_sensor_position(events).select(
        "event_id", "sensor_id", "sensor_position", *fields
    )


def rekey_event_topic(
    spark: SparkSession, data_dir: str, partitions: int = 3
) -> DataFrame:
    """Copy the event log to a topic keyed by sensor, with each sensor's events in one partition in arrival order."""
    output_dir = scratch_path(spark, "rekey")
    source_cols = ["source_partition", "source_offset"]
    topic = FolderTopic(f"{output_dir}/events", partitions)
    rekey_events(read_event_records(spark, data_dir), output_dir, topic)
    original_keys = (
        read_table(spark, data_dir, "event_log")
        .select(*POSITION_COLUMNS, "msg_key")
        .toDF(*source_cols, "old_key")
    )
    hashed_df = topic.read(spark, SOURCE_HEADERS).withColumn(
        "value_sha256", sha2("msg_value", 256)
    )
    rekeyed_df = hashed_df.join(original_keys, source_cols).select(
        *source_cols,
        col("msg_key").cast("string").alias("sensor_id"),
        (~col("old_key").eqNullSafe(col("msg_key"))).alias("rekeyed"),
        "value_sha256",
        *POSITION_COLUMNS,
    )
    return with_sensor_position(rekeyed_df).select(
        *source_cols, "sensor_id", "sensor_position", *rekeyed_df.columns[3:]
    )


def republish_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the serving table as changelog records and read them back from the topic."""
    topic = seed_changelog(
        read_table(spark, data_dir, "aggregate_store"), scratch_path(spark, "republish")
    )
    return decode_panes(topic.read(spark)).select(
        *KEYED_AGGREGATE_COLUMNS, col("msg_value").cast("string")
    )


def latest_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current value of each window in the changelog."""
    return get_current_results(read_changelog_records(spark, data_dir))


def changelog_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = AS_OF_TIME
) -> DataFrame:
    """Return a point-in-time snapshot of the results, with the time each was superseded."""
    return get_results_as_of(read_changelog_records(spark, data_dir), instant)


def retire_old_windows(
    spark: SparkSession, data_dir: str, cut: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Apply retention to a copy of the changelog and label each current result ``archived`` or ``live``."""
    output_dir = scratch_path(spark, "retention")
    changelog = FolderTopic(f"{output_dir}/changelog")
    archive = WindowArchive(spark, f"{output_dir}/archive")
    write_table(read_table(spark, data_dir, "aggregate_log"), f"{changelog.path}/copy")
    archive.retire(changelog, cut)
    tiers = {
        "archived": archive.results(),
        "live": get_current_results(changelog.read(spark)),
    }
    tier_dfs = [
        df.select("changelog_key", lit(tier).alias("tier"), *AGGREGATE_FIELDS)
        for tier, df in tiers.items()
    ]
    return tier_dfs[0].union(tier_dfs[1])


def changelog_head(
    spark: SparkSession, data_dir: str, max_messages: int = 100
) -> DataFrame:
    """Decode the first ``max_messages`` changelog records, or all records if the limit is zero or negative."""
    return decode_first_records(
        read_table(spark, data_dir, "aggregate_log"), max_messages
    )


def pane_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the cumulative changelog to event count deltas, which, unlike panes, can be summed."""
    return compute_count_deltas(decode_panes(read_changelog_records(spark, data_dir)))


def changelog_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-partition savings from compacting the changelog to the latest record per key."""
    return compact_archive(
        read_table(spark, data_dir, "aggregate_log"), scratch_path(spark, "compaction")
    )


def changelog_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published records that violate the output contract or decrease a count."""
    return find_contract_violations(
        decode_panes(read_changelog_records(spark, data_dir))
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows in the serving table that are missing, stale or should have been deleted."""
    store_df = to_changelog_columns(read_table(spark, data_dir, "aggregate_store"))
    return reconcile(store_df, decode_panes(read_changelog_records(spark, data_dir)))


def window_settling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how late each published window was updated."""
    return compute_update_stats(decode_panes(read_changelog_records(spark, data_dir)))
