"""Serving tables maintained from a stream: current results, room rollups and sensor status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    substring_index,
    to_date,
    try_sum,
    unix_micros,
    when,
)

from dewline.functions.columns import record
from dewline.functions.identifiers import changelog_key
from dewline.functions.numbers import all_finite
from dewline.functions.times import HOUR_S, add_seconds, floor_time, parse_window_bound
from dewline.operators.changelog import (
    decode_panes,
    is_change,
    is_deletion,
    get_latest_changes,
    to_changelog_columns,
)
from dewline.operators.contract import parse_valid_events
from dewline.operators.fleet import with_room
from dewline.schemas import (
    AGGREGATE_SCHEMA,
    ARRIVAL_ORDER,
    LOG_ORDER,
    MEASURE_COLUMNS,
    RECORD_SCHEMA,
    STATISTIC_COLUMNS,
)
from dewline.sources.storage import cached
from dewline.sources.stores import BatchTable, KeyedTable, build_pruning_filter
from dewline.streaming.runner import StreamRun

_STATISTICS_SCHEMA = ", ".join(f"{name} double" for name in STATISTIC_COLUMNS)
_CONTRIBUTION_SCHEMA = f"changelog_key string, location_name string, hour_start timestamp, count bigint, {_STATISTICS_SCHEMA}, day date"
_ROOM_HOUR_SCHEMA = f"location_name string, hour_start timestamp, windows bigint, event_count bigint, {_STATISTICS_SCHEMA}"
_SENSOR_STATUS_SCHEMA = (
    "sensor_id string, event_time timestamp, location_name string, temperature_c double, humidity_pct double, "
    "records bigint, last_seen_at timestamp"
)


def upsert_results(run: StreamRun, existing_df: DataFrame) -> DataFrame:
    """Upsert the latest pane for each key into the ``results`` table, seeding a new table from ``existing_df``.

    Records that are malformed or have no key are written to the ``skipped`` table.
    """
    schema = f"changelog_key string, {AGGREGATE_SCHEMA}, origin string"
    results_table = KeyedTable(
        run.spark, run.path("results"), schema, ["changelog_key"]
    )
    skipped_table = BatchTable(
        run.spark, run.path("skipped"), f"{RECORD_SCHEMA}, status string"
    )
    if results_table.is_new():
        results_table.upsert(
            to_changelog_columns(existing_df).withColumn("origin", lit("store")), 0
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as panes:
            skipped_table.append(panes.filter(~is_change()), batch_id)
            results_table.upsert(
                get_latest_changes(panes).withColumn("origin", lit("log")),
                batch_id + 1,
                is_deletion(),
            )

    records = run.rows_in_order("results", LOG_ORDER)
    panes = decode_panes(records).withColumn(
        "msg_value", when(~is_change(), col("msg_value"))
    )
    run.for_each_batch("results", panes, process_batch)
    run.execute()
    return results_table.read()


def roll_up_rooms(run: StreamRun, registry: DataFrame) -> DataFrame:
    """Aggregate the changelog into hourly statistics per registered room in the ``room_hours`` table.

    A pane replaces its window's previous contribution, and a maximum cannot be retracted by subtraction. Current
    contributions are therefore stored, partitioned by day, and the hours affected by each batch are recomputed.
    """
    contributions_table = KeyedTable(
        run.spark,
        run.path("contributions"),
        _CONTRIBUTION_SCHEMA,
        ["changelog_key"],
        ["day"],
    )
    rollup_table = KeyedTable(
        run.spark,
        run.path("room_hours"),
        _ROOM_HOUR_SCHEMA,
        ["location_name", "hour_start"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            with_room(_contributions(get_latest_changes(batch_df)), registry)
        ) as changes:
            contributions_table.upsert(changes, batch_id, delete_if=isnull("count"))
            pruning_filter = build_pruning_filter(
                changes, "day"
            ) & build_pruning_filter(changes, "hour_start")
        latest_df = contributions_table.newest_rows(
            where=pruning_filter, before=batch_id + 1
        )
        hourly_df = latest_df.groupBy("location_name", "hour_start").agg(
            *_room_statistics(), F.max("batch").alias("batch")
        )
        rollup_table.upsert(
            hourly_df.filter(col("batch") == batch_id),
            batch_id,
            delete_if=col("windows") == 0,
        )

    panes = decode_panes(run.rows_in_order("room_hours", LOG_ORDER))
    run.for_each_batch("room_hours", panes.drop("msg_key", "msg_value"), process_batch)
    run.execute()
    return rollup_table.read()


def _contributions(changes: DataFrame) -> DataFrame:
    """Return each key's current contribution to its sensor's hour, with nulls for deletions and invalid panes.

    The sensor and hour are parsed from the key, since a tombstone has no value.
    """
    is_valid = (
        (col("changelog_key") == changelog_key())
        & (col("count") > 0)
        & all_finite(*STATISTIC_COLUMNS)
    )
    contributions = changes.select(
        "changelog_key",
        regexp_replace("changelog_key", r"\|[^|]*\z", "").alias("sensor_id"),
        floor_time(
            parse_window_bound(substring_index("changelog_key", "|", -1)), HOUR_S
        ).alias("hour_start"),
        *[
            when(is_valid, col(name)).alias(name)
            for name in ("count", *STATISTIC_COLUMNS)
        ],
    )
    return contributions.filter(isnotnull("hour_start")).withColumn(
        "day", to_date("hour_start")
    )


def _room_statistics() -> list[Column]:
    def weighted_mean(name: str) -> Column:
        return (
            F.sum(col(name) * col("count")) / F.sum(col("count").cast("double"))
        ).alias(name)

    return [
        count("count").alias("windows"),
        try_sum("count").alias("event_count"),
        weighted_mean("avg_temperature_c"),
        F.max("max_temperature_c").alias("max_temperature_c"),
        weighted_mean("avg_humidity_pct"),
    ]


def track_sensors(run: StreamRun, max_silence_s: int = 180) -> DataFrame:
    """Upsert each sensor's latest reading into the ``sensor_status`` table, regardless of arrival order.

    A sensor is ``silent`` if it was last seen more than ``max_silence_s`` before the fleet's latest record. The flag
    can change without a new record from that sensor, so it is computed at read time.
    """
    status_table = KeyedTable(
        run.spark, run.path("sensor_status"), _SENSOR_STATUS_SCHEMA, ["sensor_id"]
    )
    candidate = record(
        age=-unix_micros("event_time"),
        arrival=struct(*ARRIVAL_ORDER),
        reading=struct("event_time", "location_name", *MEASURE_COLUMNS),
    )
    events = parse_valid_events(run.rows_in_any_order("sensor_status"))
    sensors = events.groupBy("sensor_id").agg(
        F.min(candidate).alias("newest"),
        count("*").alias("records"),
        F.max("appended_at").alias("last_seen_at"),
    )
    run.for_each_batch(
        "sensor_status", sensors.select("*", "newest.reading.*"), status_table.upsert
    )
    run.execute()
    status_df = status_table.read()
    fleet_last_seen = status_df.select(F.max("last_seen_at")).scalar()
    return status_df.withColumn(
        "silent", add_seconds("last_seen_at", max_silence_s) < fleet_last_seen
    )
