"""Streaming jobs over logger uploads, which may arrive up to a day after their readings were taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
    window,
)

from dewline.functions.columns import rows_before_current, rows_through_current
from dewline.functions.numbers import deterministic_mean
from dewline.functions.times import (
    HOUR_S,
    MICROS_PER_SECOND,
    MINUTE_S,
    add_seconds,
    floor_time,
)
from dewline.operators.readings import is_plausible_temperature
from dewline.schemas import UPLOAD_ORDER
from dewline.sources.storage import cached
from dewline.sources.stores import KeyedTable
from dewline.streaming.runner import StreamRun
from dewline.streaming.state import (
    MAX_UPLOAD_DELAY_S,
    EVICTION_TIME_COLUMN,
    with_eviction_time,
    deduplicate_on_time_uploads,
)

_MOVING_SUMMARY_SCHEMA = (
    "sensor_id string, window_start timestamp, window_end timestamp, readings bigint, "
    "min_temperature_c double, avg_temperature_c double, max_temperature_c double"
)
_SESSION_SCHEMA = "sensor_id string, started_at timestamp, ended_at timestamp, readings bigint, ended_on date"


def summarise_sliding(
    run: StreamRun, window_s: int = HOUR_S, slide_s: int = 15 * MINUTE_S
) -> DataFrame:
    """Upsert sliding-window temperature statistics per sensor into ``sliding_stats``. Late uploads update them."""
    table = KeyedTable(
        run.spark,
        run.path("sliding_stats"),
        _MOVING_SUMMARY_SCHEMA,
        ["sensor_id", "window_start"],
    )
    uploads = deduplicate_on_time_uploads(
        run.rows_in_order("sliding_stats", UPLOAD_ORDER).filter(
            is_plausible_temperature()
        )
    )
    windowed_df = uploads.withColumn(
        "window", window("event_time", f"{window_s} seconds", f"{slide_s} seconds")
    )
    summaries = (
        with_eviction_time(
            windowed_df, "emitted_at", add_seconds("window.end", MAX_UPLOAD_DELAY_S)
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .groupBy("sensor_id", "window_start", "window_end", EVICTION_TIME_COLUMN)
        .agg(
            count("*").alias("readings"),
            F.min("temperature_c").alias("min_temperature_c"),
            deterministic_mean("temperature_c").alias("avg_temperature_c"),
            F.max("temperature_c").alias("max_temperature_c"),
        )
    )
    run.for_each_batch("sliding_stats", summaries, table.upsert)
    run.execute()
    return table.read()


def track_sessions(run: StreamRun, max_gap_s: int = 30 * MINUTE_S) -> DataFrame:
    """Sessionize each sensor's readings into the ``sessions`` table, including sessions that are still open.

    Spark's session windows cannot emit a session until it is final, which here would take a day. Instead, each batch
    is merged with the stored sessions it could extend, and superseded sessions are deleted. The table is
    partitioned by end date, so old sessions are pruned from reads.
    """
    table = KeyedTable(
        run.spark,
        run.path("sessions"),
        _SESSION_SCHEMA,
        ["sensor_id", "started_at"],
        ["ended_on"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Readings in the same max_gap_s bucket share a session, so the time span bounds the rows per sensor.
        buckets = batch_df.groupBy(
            "sensor_id", floor_time("event_time", max_gap_s).alias("period")
        ).agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("readings"),
        )
        with cached(buckets.drop("period")) as partial_sessions:
            (min_start_micros,) = partial_sessions.agg(
                F.min(unix_micros("started_at"))
            ).first()
            cutoff = timestamp_micros(
                lit(min_start_micros).cast("bigint") - max_gap_s * MICROS_PER_SECOND
            )
            pruning_filter = (col("ended_on") >= to_date(cutoff)) & (
                col("ended_at") >= cutoff
            )
            merged_df = _revise_sessions(
                table.read(pruning_filter, before=batch_id).drop("ended_on"),
                partial_sessions,
                max_gap_s,
            )
            table.upsert(
                merged_df.withColumn("ended_on", to_date("ended_at")),
                batch_id,
                delete_if=col("absorbed"),
            )

    uploads = deduplicate_on_time_uploads(run.rows_in_order("sessions", UPLOAD_ORDER))
    run.for_each_batch(
        "sessions", uploads.select("sensor_id", "event_time"), process_batch
    )
    run.execute()
    return table.read().drop("ended_on")


def _revise_sessions(
    stored_sessions: DataFrame, partial_sessions: DataFrame, max_gap_s: int
) -> DataFrame:
    """Return new and updated sessions, plus a row flagged ``absorbed`` for each stored start time they supersede."""
    intervals = partial_sessions.withColumn("is_new", lit(True)).unionByName(
        stored_sessions.withColumn("is_new", lit(False))
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("started_at", "is_new")
    max_previous_end = F.max("ended_at").over(rows_before_current(sensor_window))
    flagged_df = intervals.withColumn(
        "after_gap", col("started_at") > add_seconds(max_previous_end, max_gap_s)
    )
    sessionized_df = flagged_df.withColumn(
        "session", count_if("after_gap").over(rows_through_current(sensor_window))
    )
    sessions = sessionized_df.groupBy("sensor_id", "session").agg(
        F.min("started_at").alias("start"),
        F.max("ended_at").alias("ended_at"),
        F.sum("readings").alias("readings"),
        F.max("is_new").alias("grown"),
        collect_list(when(~col("is_new"), col("started_at"))).alias("stored_starts"),
    )
    start_times = array_union(array("start"), "stored_starts")
    exploded_df = sessions.filter("grown").withColumn(
        "started_at", explode(start_times)
    )
    return exploded_df.withColumn("absorbed", col("started_at") != col("start"))
