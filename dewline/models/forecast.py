"""Forecast each sensor's mean temperature one hour ahead for early warning.

A single fleet-wide linear model predicts the hour-over-hour change from the time of day, the sensor's
historical daily seasonality, and its last two changes.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, count, hour, isnotnull, lag, sin, when

from dewline.functions.columns import rows_before_current
from dewline.functions.numbers import clamp
from dewline.functions.times import HOUR_S, add_seconds
from dewline.models.linear import LinearModel
from dewline.operators.readings import compute_hourly_means, usable_readings
from dewline.sources.storage import materialize, write_table

_FEATURES = (
    "day_sine",
    "day_cosine",
    "own_swing",
    "own_swing_lead",
    "last_change",
    "earlier_change",
    "last_jump",
)
# Larger changes come from open doors, relocations and glitches. Clip them so outliers do not distort the fit.
_MAX_NORMAL_CHANGE_C = 1.0
_MAX_JUMP_C = 5.0


def forecast_temperatures(
    readings: DataFrame, output_path: str, cutoff: datetime
) -> DataFrame:
    """Train on the hours before ``cutoff`` and forecast each remaining hour whose previous hour has readings.

    Writes ``model`` and ``errors``, which compares its mean absolute error with a previous-hour baseline.
    """
    features_df = materialize(build_forecast_features(readings))
    model = fit_forecaster(features_df.filter(col("hour_start") < cutoff))
    model.save(readings.sparkSession, f"{output_path}/model")
    forecasts = features_df.filter(col("hour_start") >= cutoff).select(
        "sensor_id",
        "hour_start",
        "previous_c",
        "actual_c",
        (col("previous_c") + model.score()).alias("forecast_c"),
    )
    errors = forecasts.agg(
        count("*").alias("forecasts"),
        avg(F.abs(col("forecast_c") - col("actual_c"))).alias("model_error_c"),
        avg(F.abs(col("previous_c") - col("actual_c"))).alias("previous_hour_error_c"),
    )
    write_table(errors, f"{output_path}/errors")
    return forecasts


def fit_forecaster(training_df: DataFrame) -> LinearModel:
    """Fit an hourly change model on ``build_forecast_features`` output. With no rows, it predicts zero change."""
    if training_df.isEmpty():
        return LinearModel()
    label = _clip_change(col("actual_c") - col("previous_c"), _MAX_NORMAL_CHANGE_C)
    return LinearModel.fit(
        LinearRegression(regParam=0.001, solver="normal"), training_df, _FEATURES, label
    )


def build_forecast_features(readings: DataFrame) -> DataFrame:
    """Return ``actual_c``, ``previous_c`` and features per sensor and hour. Features use only earlier readings."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour_start")
    history_window = rows_before_current(sensor_window)

    def lag_hours(col_name: str, hours: int) -> Column:
        is_contiguous = add_seconds(
            lag("hour_start", hours).over(sensor_window), hours * HOUR_S
        ) == col("hour_start")
        return when(is_contiguous, lag(col_name, hours).over(sensor_window))

    hourly_means = compute_hourly_means(
        usable_readings(readings), "sensor_id"
    ).withColumnRenamed("mean_c", "actual_c")
    changes = hourly_means.withColumn("previous_c", lag_hours("actual_c", 1)).filter(
        isnotnull("previous_c")
    )
    changes = changes.withColumn("change", col("actual_c") - col("previous_c"))

    angle = hour("hour_start") * (2 * math.pi / 24)
    sine = sin(angle)
    cosine = cos(angle)
    clipped_change = _clip_change(col("change"), _MAX_NORMAL_CHANGE_C)
    history = changes.withColumns(
        {
            "with_sine": avg(clipped_change * sine).over(history_window),
            "with_cosine": avg(clipped_change * cosine).over(history_window),
            "change_1": lag_hours("change", 1),
            "change_2": lag_hours("change", 2),
        }
    ).fillna(0.0)
    last_change = _clip_change(col("change_1"), _MAX_NORMAL_CHANGE_C)
    features = {
        "day_sine": sine,
        "day_cosine": cosine,
        "own_swing": col("with_sine") * sine + col("with_cosine") * cosine,
        "own_swing_lead": col("with_sine") * cosine - col("with_cosine") * sine,
        "last_change": last_change,
        "earlier_change": _clip_change(col("change_2"), _MAX_NORMAL_CHANGE_C),
        "last_jump": _clip_change(col("change_1") - last_change, _MAX_JUMP_C),
    }
    return history.withColumns(features).select(
        "sensor_id", "hour_start", "previous_c", "actual_c", *_FEATURES
    )


def _clip_change(change: Column, limit: float) -> Column:
    return clamp(change, -limit, limit)
