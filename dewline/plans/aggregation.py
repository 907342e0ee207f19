"""Batch queries for statistics per sensor and window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from dewline.jobs.aggregation import backfill, publish_corrections
from dewline.jobs.incremental import IncrementalStats
from dewline.jobs.summaries import roll_up_partials
from dewline.operators.changelog import with_changelog_key
from dewline.operators.dedup import distinct_events
from dewline.operators.partials import merged_partials
from dewline.operators.statistics import pane_history
from dewline.operators.windows import WINDOW_KEY
from dewline.schemas import STATISTIC_COLUMNS
from dewline.sources.storage import scratch_path
from dewline.sources.tables import read_event_records, read_table


def backfill_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, means and peak per sensor and minute from the full archive, including all late events."""
    return backfill(
        read_event_records(spark, data_dir), scratch_path(spark, "backfill")
    )


def capped_window_stats(
    spark: SparkSession, data_dir: str, max_records: int = 1000
) -> DataFrame:
    """Run a trial backfill on the first records in arrival order."""
    return backfill(
        read_table(spark, data_dir, "event_log"),
        scratch_path(spark, "trial"),
        max_records=max_records,
    )


def incremental_window_stats(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """Return the stored statistics after successive incremental runs over a growing portion of the archive."""
    job = IncrementalStats(spark, scratch_path(spark, "incremental"))
    arrival_micros = unix_micros("appended_at")
    percentiles = [run / runs for run in range(1, runs + 1)]
    (cutoffs,) = (
        read_table(spark, data_dir, "event_log")
        .agg(percentile_approx(arrival_micros, percentiles))
        .first()
    )
    for cutoff in cutoffs or []:
        job.run(
            read_event_records(spark, data_dir).filter(
                col("appended_at") <= timestamp_micros(lit(cutoff))
            )
        )
    return job.results()


def accumulating_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every window's pane history: its cumulative result after each event."""
    panes = with_changelog_key(
        pane_history(distinct_events(read_event_records(spark, data_dir)))
    )
    return panes.select(
        "changelog_key", *WINDOW_KEY, "event_id", "count", *STATISTIC_COLUMNS
    )


def late_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected results for windows in which the streaming job dropped late events."""
    return publish_corrections(
        read_event_records(spark, data_dir), scratch_path(spark, "corrections")
    )


def merge_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the partial aggregates flushed by separate workers into final statistics."""
    return merged_partials(read_table(spark, data_dir, "window_partials"))


def hour_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up per-minute partial aggregates to hours and days, weighted by event count."""
    return roll_up_partials(
        read_table(spark, data_dir, "window_partials"), scratch_path(spark, "rollup")
    )
