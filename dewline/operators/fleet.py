"""Reconcile the event feed with the registry of installed sensors.

The registry grows with the fleet, so joins to it have no broadcast hint: Spark broadcasts it while its measured
size allows, and otherwise shuffles it and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    greatest,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    unix_seconds,
    when,
)

from dewline.functions.columns import hash_prefixed_keys
from dewline.functions.times import (
    MICROS_PER_SECOND,
    MINUTE_S,
    floor_time,
    micros_between,
)
from dewline.schemas import ARRIVAL_ORDER


def with_room(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each sensor's registered ``location_name``, or null for unregistered sensors."""
    return df.join(registry.select("sensor_id", "location_name"), "sensor_id", "left")


def check_registry_coverage(registry: DataFrame, events: DataFrame) -> DataFrame:
    """Classify every sensor in the registry or the valid events as unregistered, silent, moved or ok."""
    arrival_with_location = when(col("location_name") != "", struct(*ARRIVAL_ORDER))
    reporting = events.groupBy(*hash_prefixed_keys("sensor_id")).agg(
        count("*").alias("records"),
        max_by("location_name", arrival_with_location).alias("reported_location"),
    )
    registered = registry.withColumnRenamed(
        "location_name", "registered_location"
    ).withColumn("listed", lit(True))
    status = (
        when(isnull("listed"), "unregistered")
        .when(col("records") == 0, "silent")
        .when(col("registered_location") != col("reported_location"), "moved")
        .otherwise("ok")
    )
    joined = registered.join(reporting, "sensor_id", "full").fillna({"records": 0})
    return joined.select(
        "sensor_id",
        "records",
        "registered_location",
        "reported_location",
        status.alias("status"),
    )


def reporting_gaps(
    events: DataFrame,
    registry: DataFrame,
    max_intervals: int = 3,
    default_interval_s: int = 60,
) -> DataFrame:
    """Find gaps longer than ``max_intervals`` reporting intervals between a sensor's consecutive event times.

    An interval is at least a second, so no gap fits inside a bucket of ``max_intervals`` seconds. Aggregating each
    bucket to its first and last timestamp bounds the rows per sensor by the time span, regardless of event volume.
    """
    buckets = events.groupBy("sensor_id", floor_time("event_time", max_intervals)).agg(
        F.min("event_time").alias("gap_end"), F.max("event_time").alias("last_time")
    )
    candidate_gaps = (
        buckets.withColumn(
            "gap_start",
            lag("last_time").over(Window.partitionBy("sensor_id").orderBy("gap_end")),
        )
        .withColumn("pause_us", micros_between("gap_start", "gap_end"))
        .filter(col("pause_us") > max_intervals * MICROS_PER_SECOND)
    )
    with_interval = candidate_gaps.join(
        _configured_intervals(registry), "sensor_id", "left"
    ).fillna({"interval_s": default_interval_s})
    interval_us = col("interval_s").cast("bigint") * MICROS_PER_SECOND
    missed_events = call_function("div", col("pause_us"), interval_us) - 1
    gaps = with_interval.filter(col("pause_us") > max_intervals * interval_us)
    return gaps.select(
        "sensor_id",
        "gap_start",
        "gap_end",
        "interval_s",
        missed_events.alias("missed_events"),
    )


def compute_send_rates(
    events: DataFrame, registry: DataFrame, default_interval_s: int = 60
) -> DataFrame:
    """Compute each sensor's rate of distinct events relative to the rate expected from its reporting interval.

    At twice the expected rate or more, the id is flagged as ``shared`` (e.g. by devices still using a factory id)
    and its statistics mix several devices. Events are bucketed into periods of one interval, at least a minute
    long. Only active periods count, so gaps and clock resets do not lower the rate.
    """
    # Pre-aggregating by second bounds the rows per sensor by the time span, regardless of event volume.
    per_second = events.groupBy(
        "sensor_id", unix_seconds("event_time").alias("second")
    ).count()
    with_interval = per_second.join(
        _configured_intervals(registry), "sensor_id", "left"
    ).fillna({"interval_s": default_interval_s})
    period_s = greatest("interval_s", lit(MINUTE_S))
    period = floor(col("second") / period_s)
    per_period = with_interval.groupBy("sensor_id", "interval_s", period).agg(
        F.sum("count").alias("count")
    )
    per_sensor = per_period.groupBy("sensor_id", "interval_s").agg(
        F.sum("count").alias("events"), count("*").alias("active_periods")
    )
    rate = col("events") * col("interval_s") / (col("active_periods") * period_s)
    return per_sensor.select(
        "sensor_id",
        "events",
        "active_periods",
        "interval_s",
        rate.alias("relative_rate"),
        (rate >= 2).alias("shared"),
    )


def _configured_intervals(registry: DataFrame) -> DataFrame:
    return registry.filter(col("interval_s") > 0).select("sensor_id", "interval_s")
