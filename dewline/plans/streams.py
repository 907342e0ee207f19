"""Queries that run a streaming job over an archived table and return its output.

Jobs that depend on arrival order read the table through a replay; the others stream its files directly.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dewline.models.anomalies import fit_sensor_baselines
from dewline.operators.accounting import count_landed_per_minute
from dewline.sources.storage import scratch_path, store
from dewline.sources.tables import read_table, table_source
from dewline.streaming.alerts import alert_on_heat, score_live_events
from dewline.streaming.audit import aggregate_and_list_dropped
from dewline.streaming.flow import run_whole_flow
from dewline.streaming.landing import land_distinct_events, land_panes, land_records
from dewline.streaming.live import (
    aggregate_live,
    emit_closed_windows,
    published_results,
)
from dewline.streaming.metrics import ProgressTable
from dewline.streaming.panes import aggregate_by_sensor_clock, publish_event_panes
from dewline.streaming.runner import Schedule, StreamRun
from dewline.streaming.serving import roll_up_rooms, track_sensors, upsert_results
from dewline.streaming.uploads import summarise_sliding, track_sessions

# Process an archive in at least two micro-batches so that results are published while windows are still open.
_ARCHIVE_SCHEDULE = Schedule(min_batches=2, input_is_final=True)


def _create_stream_run(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schedule: Schedule = _ARCHIVE_SCHEDULE,
) -> StreamRun:
    return StreamRun(
        spark, table_source(data_dir, table), scratch_path(spark, "stream"), schedule
    )


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live job's latest published result for each sensor and minute."""
    run = _create_stream_run(spark, data_dir, "event_log")
    return published_results(run, aggregate_live(run).changelog)


def timed_window_stats(
    spark: SparkSession, data_dir: str, max_seconds: float = 600
) -> DataFrame:
    """Return the live job's published results at timeout or end of input, with the reason in ``stopped_by``."""
    run = _create_stream_run(
        spark,
        data_dir,
        "event_log",
        replace(_ARCHIVE_SCHEDULE, max_seconds=max_seconds),
    )
    report = aggregate_live(run)
    return published_results(run, report.changelog).withColumn(
        "stopped_by", lit(report.stopped_by)
    )


def stream_dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records that the live job drops as duplicate or expired."""
    return aggregate_and_list_dropped(_create_stream_run(spark, data_dir, "event_log"))


def stream_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the live job's throughput, state size and publish latency per batch, and its backlog per partition."""
    run = _create_stream_run(spark, data_dir, "event_log")
    metrics = ProgressTable(run)
    aggregate_live(run, on_progress=metrics.record)
    return metrics.read()


def readings_to_current_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run logger readings end to end through the producer, the live job and the consumer."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return run_whole_flow(
        readings, scratch_path(spark, "flow"), schedule=Schedule(input_is_final=True)
    )


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one final result per sensor and minute once event time has passed the allowed lateness."""
    return emit_closed_windows(_create_stream_run(spark, data_dir, "event_log"))


def stream_event_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a cumulative pane after every event and at each window's end, marked early, on time or late."""
    return publish_event_panes(_create_stream_run(spark, data_dir, "event_log"))


def stream_sensor_clock_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live statistics, measuring lateness against each sensor's own clock."""
    run = _create_stream_run(spark, data_dir, "event_log")
    return published_results(run, aggregate_by_sensor_clock(run)).drop("changelog_key")


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream and return each valid, unexpired event once."""
    return land_distinct_events(_create_stream_run(spark, data_dir, "event_log"))


def stream_land_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land valid events and rejected records, then count them by partition and minute."""
    return count_landed_per_minute(
        *land_records(_create_stream_run(spark, data_dir, "event_log"))
    )


def stream_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest reading and whether it has stopped reporting."""
    return track_sensors(_create_stream_run(spark, data_dir, "event_log"))


def stream_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a row each time a sensor's overheating alert is raised or cleared."""
    return alert_on_heat(_create_stream_run(spark, data_dir, "event_log"))


def stream_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live events for anomalies against each sensor's historical baseline."""
    run = _create_stream_run(spark, data_dir, "event_log")
    baselines = store(
        fit_sensor_baselines(read_table(spark, data_dir, "sensor_readings")),
        run.path("models"),
    )
    return score_live_events(run, baselines)


def consume_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record of the result changelog and return it with its partition and offset."""
    return land_panes(_create_stream_run(spark, data_dir, "aggregate_log"))


def stream_upsert_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the changelog into the serving table and return the result."""
    return upsert_results(
        _create_stream_run(spark, data_dir, "aggregate_log"),
        read_table(spark, data_dir, "aggregate_store"),
    )


def stream_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly statistics per room from the cumulative changelog."""
    return roll_up_rooms(
        _create_stream_run(spark, data_dir, "aggregate_log"),
        read_table(spark, data_dir, "sensor_registry"),
    )


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature per sensor over a one-hour window that slides every 15 minutes."""
    return summarise_sliding(_create_stream_run(spark, data_dir, "sensor_readings"))


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each logger's readings, merging sessions when late readings fill a gap."""
    return track_sessions(_create_stream_run(spark, data_dir, "sensor_readings"))
