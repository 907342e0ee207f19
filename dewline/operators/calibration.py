"""Match inspections to the preceding sensor reading and calibrate readings using the measured error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from dewline.functions.columns import union_by_name
from dewline.functions.numbers import is_finite
from dewline.functions.times import MINUTE_S, add_seconds, floor_time
from dewline.operators.readings import usable_readings
from dewline.operators.sequences import SkewAwareWindow, previous_value
from dewline.sources.storage import materialize


def match_inspections(
    inspections: DataFrame, readings: DataFrame, max_age_s: int = 30 * MINUTE_S
) -> DataFrame:
    """Return every inspection with its sensor's latest reading at most ``max_age_s`` earlier and that reading's error.

    This as-of join unions both sides into one timeline per sensor and carries the latest reading forward, which
    avoids a many-to-many join no matter how often a sensor reports or is inspected.
    """
    inspection_events = inspections.select(
        "sensor_id",
        col("inspected_at").alias("at"),
        lit(True).alias("is_check"),
        col("inspection_id").alias("id"),
        "reference_temperature_c",
    )
    has_join_keys = isnotnull("sensor_id") & isnotnull("at")

    # With time buckets of max_age_s, a match must be in the inspection's bucket or the previous one.
    buckets = array(
        floor_time("at", max_age_s),
        floor_time(add_seconds("at", -max_age_s), max_age_s),
    )
    bucket_keys = (
        inspection_events.filter(has_join_keys)
        .select("sensor_id", explode(buckets).alias("period"))
        .distinct()
    )
    nearby_readings = readings.withColumn(
        "period", floor_time("event_time", max_age_s)
    ).join(bucket_keys, bucket_keys.columns, "left_semi")
    candidates = usable_readings(nearby_readings).select(
        "sensor_id",
        col("event_time").alias("at"),
        lit(False).alias("is_check"),
        col("reading_id").alias("id"),
        struct("reading_id", "event_time", "temperature_c").alias("reading"),
    )

    timeline = materialize(
        union_by_name(candidates, inspection_events.filter(has_join_keys))
    )
    with_previous = SkewAwareWindow(
        timeline, ["sensor_id"], ["at", "is_check", "id"]
    ).scan(timeline, last=previous_value("reading"))
    is_recent = col("last.event_time") >= add_seconds("at", -max_age_s)
    matched = with_previous.filter("is_check").withColumn(
        "match", when(is_recent, col("last"))
    )
    return union_by_name(matched, inspection_events.filter(~has_join_keys)).select(
        col("id").alias("inspection_id"),
        "sensor_id",
        "match.*",
        (col("match.temperature_c") - col("reference_temperature_c")).alias("error_c"),
    )


def calibrate(readings: DataFrame, inspections: DataFrame) -> DataFrame:
    """Add ``calibrated_c`` (temperature minus the sensor's latest finite ``error_c``) and the ``inspection_id`` used.

    A correction applies from its ``inspected_at`` onward, with ties going to the highest ID. Temperatures before
    the first correction are unchanged. Scans ``readings`` more than once.
    """
    corrections = inspections.filter(is_finite("error_c")).select(
        "sensor_id",
        col("inspected_at").alias("event_time"),
        lit(False).alias("is_reading"),
        col("inspection_id").alias("id"),
        struct("inspection_id", "error_c").alias("check"),
    )
    reading_events = readings.withColumns(
        {"is_reading": lit(True), "id": col("reading_id")}
    )
    timeline = union_by_name(reading_events, materialize(corrections))
    sensor_window = SkewAwareWindow(
        timeline, ["sensor_id"], ["event_time", "is_reading", "id"]
    )
    calibrated = col("temperature_c") - coalesce("last.error_c", lit(0.0))
    with_correction = sensor_window.scan(timeline, last=previous_value("check")).filter(
        "is_reading"
    )
    return with_correction.select(
        *readings.columns, "last.inspection_id", calibrated.alias("calibrated_c")
    )
