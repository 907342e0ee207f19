"""Impute missing or implausible humidity with a per-sensor regression on temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, regr_slope, when

from dewline.functions.numbers import clamp
from dewline.operators.readings import (
    HUMIDITY_RANGE_PCT,
    is_plausible_humidity,
    usable_readings,
)
from dewline.sources.storage import store


def impute_humidity(readings: DataFrame, output_path: str) -> DataFrame:
    """Write per-sensor regressions to ``humidity_lines`` and return imputed values for readings of unknown humidity."""
    return fill_humidity(
        readings,
        store(fit_humidity_regressions(readings), f"{output_path}/humidity_lines"),
    )


def fit_humidity_regressions(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Fit a least-squares ``line`` per sensor, or use the ``mean`` given too few readings or constant temperature."""
    training_df = usable_readings(
        readings.filter(is_plausible_humidity()), "humidity_pct"
    )
    can_fit_slope = (count("*") >= min_readings) & (
        F.min("temperature_c") < F.max("temperature_c")
    )
    slope = when(can_fit_slope, regr_slope("humidity_pct", "temperature_c")).otherwise(
        0.0
    )
    return training_df.groupBy("sensor_id").agg(
        count("*").alias("known_readings"),
        when(can_fit_slope, "line").otherwise("mean").alias("method"),
        slope.alias("slope"),
        (avg("humidity_pct") - slope * avg("temperature_c")).alias("intercept"),
    )


def fill_humidity(readings: DataFrame, regressions: DataFrame) -> DataFrame:
    """Return cleaned readings with missing or implausible humidity, imputed where the sensor has a regression."""
    to_impute = usable_readings(
        readings.filter(~is_plausible_humidity().eqNullSafe(True))
    )
    estimate = col("intercept") + col("slope") * col("temperature_c")
    return to_impute.join(regressions, "sensor_id", "left").select(
        "reading_id",
        "sensor_id",
        "temperature_c",
        coalesce("method", lit("none")).alias("method"),
        clamp(estimate, *HUMIDITY_RANGE_PCT).alias("filled_humidity_pct"),
    )
