"""Room-level reports aggregated across sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, ln, to_date

from dewline.functions.columns import record, aggregate_for_skew_join
from dewline.functions.numbers import is_finite
from dewline.operators.fleet import with_room
from dewline.operators.readings import (
    is_plausible_humidity,
    room_hourly_means,
    clean_room_readings,
)
from dewline.operators.selection import top_per_group
from dewline.operators.sequences import SkewAwareWindow, count_all, count_before
from dewline.sources.storage import materialize

# The coefficients of the Magnus formula over water (Sonntag 1990).
_MAGNUS_B = 17.62
_MAGNUS_C = 243.12


def compute_room_window_stats(events: DataFrame) -> DataFrame:
    """Compute statistics per reported room and window from distinct events with finite measures."""
    finite_events = events.filter(
        is_finite("temperature_c") & is_finite("humidity_pct")
    )
    per_sensor = finite_events.groupBy(
        "location_name", "window_start", "sensor_id"
    ).agg(
        count("*").alias("events"),
        F.sum("temperature_c").alias("temperature_sum"),
        F.max("temperature_c").alias("peak"),
        F.sum("humidity_pct").alias("humidity_sum"),
    )
    return per_sensor.groupBy("location_name", "window_start").agg(
        count("*").alias("sensors"),
        F.sum("events").alias("event_count"),
        (F.sum("temperature_sum") / F.sum("events")).alias("avg_temperature_c"),
        F.max("peak").alias("max_temperature_c"),
        (F.sum("humidity_sum") / F.sum("events")).alias("avg_humidity_pct"),
        F.min(record(rank=-col("peak"), sensor_id=col("sensor_id")))["sensor_id"].alias(
            "hottest_sensor"
        ),
    )


def find_hottest_windows(
    aggregates: DataFrame, registry: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` stored windows with the highest finite maximum temperature in each registered room."""
    room_windows = with_room(
        aggregates.filter(is_finite("max_temperature_c")), registry
    )
    top_windows = top_per_group(
        room_windows,
        ["location_name"],
        [desc("max_temperature_c"), "window_start", "sensor_id"],
        top_n,
    )
    return top_windows.select(
        "location_name",
        "place",
        "sensor_id",
        "window_start",
        "max_temperature_c",
        "event_count",
    )


def compare_with_peers(
    readings: DataFrame, min_sensors: int = 3, tolerance_c: float = 2.0
) -> DataFrame:
    """Compare each sensor's hourly mean with its room's exact median, where at least ``min_sensors`` reported."""
    hourly_means = materialize(room_hourly_means(readings))
    with_median = hourly_means.join(
        compute_room_medians(hourly_means).filter(col("sensors") >= min_sensors),
        ["location_name", "hour_start"],
    )
    return with_median.select(
        "location_name",
        "sensor_id",
        "hour_start",
        "sensors",
        col("mean_c").alias("sensor_mean_c"),
        "room_median_c",
        (F.round(F.abs(col("mean_c") - col("room_median_c")), 6) > tolerance_c).alias(
            "deviant"
        ),
    )


def compute_room_medians(hourly_means: DataFrame) -> DataFrame:
    """Compute the sensor count and median of sensor means per room and hour. Reads ``hourly_means`` repeatedly.

    The median is found by rank, since Spark's built-in median would collect all of a room's values in one task's memory.
    """
    keys = ["location_name", "hour_start"]
    ranked = SkewAwareWindow(hourly_means, keys, ["mean_c", "sensor_id"]).scan(
        hourly_means, before=count_before(), sensors=count_all()
    )
    median_rows = ranked.filter(F.abs(2 * col("before") + 1 - col("sensors")) <= 1)
    return aggregate_for_skew_join(
        median_rows,
        keys,
        F.max("sensors").alias("sensors"),
        avg("mean_c").alias("room_median_c"),
    )


def daily_dew_points(readings: DataFrame, margin_c: float = 4.0) -> DataFrame:
    """Compute daily dew points per room and count the readings less than ``margin_c`` above their dew point."""
    valid_readings = clean_room_readings(
        readings.filter(is_plausible_humidity() & (col("humidity_pct") > 0)),
        "humidity_pct",
    )
    temperature = col("temperature_c")
    gamma = ln(col("humidity_pct") / 100) + _MAGNUS_B * temperature / (
        _MAGNUS_C + temperature
    )
    dew_points = valid_readings.withColumn(
        "dew_point", _MAGNUS_C * gamma / (_MAGNUS_B - gamma)
    )
    return dew_points.groupBy(
        "location_name", to_date("event_time").alias("utc_date")
    ).agg(
        count("*").alias("readings"),
        avg("dew_point").alias("avg_dew_point_c"),
        F.max("dew_point").alias("max_dew_point_c"),
        count_if(temperature - col("dew_point") < margin_c).alias("near_condensation"),
    )
