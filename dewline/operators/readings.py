"""Clean logger readings, the common first step of the series, room and model operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from dewline.functions.numbers import deterministic_mean
from dewline.functions.times import HOUR_S, floor_time

# Measurement ranges of the hardware. Out-of-range values, such as -127 and 85, are device error codes.
TEMPERATURE_RANGE_C = (-50.0, 80.0)
HUMIDITY_RANGE_PCT = (0.0, 100.0)
HEAT_LIMIT_C = 30.0


def is_plausible_temperature() -> Column:
    return col("temperature_c").between(*TEMPERATURE_RANGE_C)


def is_plausible_humidity() -> Column:
    return col("humidity_pct").between(*HUMIDITY_RANGE_PCT)


def usable_readings(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct readings with a sensor id, event time and plausible temperature, keeping ``extra_columns``."""
    valid_readings = readings.filter(
        isnotnull("sensor_id") & isnotnull("event_time") & is_plausible_temperature()
    )
    return valid_readings.select(
        "reading_id", "sensor_id", "event_time", "temperature_c", *extra_columns
    ).distinct()


def clean_room_readings(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the cleaned readings that have a non-null ``location_name``."""
    return usable_readings(
        readings.filter(isnotnull("location_name")), "location_name", *extra_columns
    )


def compute_hourly_means(cleaned_readings: DataFrame, *keys: str) -> DataFrame:
    """Compute the mean temperature ``mean_c`` per key and ``hour_start``. The time span bounds the rows per key."""
    hour_start = floor_time("event_time", HOUR_S).alias("hour_start")
    return cleaned_readings.groupBy(*keys, hour_start).agg(
        deterministic_mean("temperature_c").alias("mean_c")
    )


def room_hourly_means(readings: DataFrame) -> DataFrame:
    """Clean raw readings and compute hourly means per room and sensor."""
    return compute_hourly_means(
        clean_room_readings(readings), "location_name", "sensor_id"
    )
