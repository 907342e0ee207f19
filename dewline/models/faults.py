"""Detect faulty sensors from their recent readings to help prioritize inspections.

Faulty sensors get stuck on one value, become noisy, or drift from their room's median and their own baseline.
Features for each failure mode are computed per sensor and hour, and a logistic regression is trained on
technicians' labels. To avoid leakage, each inspection uses only the hours that had ended by its timestamp.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    least,
    rint,
    row_number,
    sequence,
    sqrt,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
)

from dewline.functions.columns import rows_through_current
from dewline.functions.numbers import clamp, deterministic_mean
from dewline.functions.times import HOUR_S, add_seconds, floor_time
from dewline.models.linear import LinearModel
from dewline.operators.readings import usable_readings
from dewline.operators.rooms import compute_room_medians
from dewline.operators.sequences import SkewAwareWindow, sum_before
from dewline.sources.storage import materialize, write_table

_FEATURES = (
    "frozen_hour",
    "frozen_hours",
    "noise",
    "lasting_noise",
    "off_room",
    "off_own_past",
    "off_past_alone",
)
# Forward-fill features for at most this long when a sensor stops reporting.
_FEATURE_MAX_AGE_S = 12 * HOUR_S
# With fewer sensors, the room median cannot identify the outlier.
_MIN_PEERS = 3


def classify_inspections(
    inspections: DataFrame, readings: DataFrame, output_path: str, cutoff: datetime
) -> DataFrame:
    """Train on labeled inspections before ``cutoff`` and predict ``fault_probability`` for those at or after it.

    Writes ``model`` and ``accuracy`` (ROC AUC on the scored inspections) under ``output_path``.
    """
    valid_inspections = inspections.dropna(subset=["sensor_id", "inspected_at"]).drop(
        "reference_temperature_c"
    )
    with_hour = valid_inspections.withColumn(
        "known_at", floor_time("inspected_at", HOUR_S)
    )
    examples = materialize(
        with_hour.join(
            build_fault_features(readings), ["sensor_id", "known_at"], "left"
        ).fillna(0.0)
    )
    model = fit_fault_model(
        examples.filter((col("inspected_at") < cutoff) & isnotnull("faulty"))
    )
    model.save(inspections.sparkSession, f"{output_path}/model")
    probability = (1 / (1 + exp(-model.score()))).alias("fault_probability")
    predictions = examples.filter(col("inspected_at") >= cutoff).select(
        "inspection_id", "sensor_id", "faulty", probability
    )
    write_table(area_under_roc(predictions), f"{output_path}/accuracy")
    return predictions


def fit_fault_model(training_df: DataFrame) -> LinearModel:
    """Fit a model of the log odds of a fault, falling back to the smoothed base rate if either class is absent."""
    num_positive, num_negative = training_df.agg(
        count_if("faulty"), count_if(~col("faulty"))
    ).first()
    if not num_positive or not num_negative:
        return LinearModel(math.log((num_positive + 1) / (num_negative + 1)))
    return LinearModel.fit(
        LogisticRegression(regParam=0.01, tol=1e-4),
        training_df,
        _FEATURES,
        col("faulty"),
    )


def build_fault_features(readings: DataFrame) -> DataFrame:
    """Build point-in-time features per sensor and ``known_at`` hour, scaled to [0, 1] or null if unknown."""
    rolling_stats = _add_rolling_features(_compute_hourly_stats(readings))
    features = {
        "frozen_hour": when(
            col("low_c") == col("high_c"), _min_max_scale(col("readings"), 1, 5)
        ),
        "frozen_hours": when(
            col("recent_range") == 0, _min_max_scale(col("recent_readings"), 2, 5)
        ),
        "noise": _min_max_scale(col("mean_spread"), 0.4, 1.4),
        "lasting_noise": _min_max_scale(col("least_spread"), 0.4, 1.2),
        "off_room": _min_max_scale(col("least_room_gap"), 0.7, 2.0),
        "off_own_past": _min_max_scale(col("lasting_gap"), 1.0, 3.0),
        "off_past_alone": when(
            isnull("least_room_gap"), _min_max_scale(col("lasting_gap"), 1.0, 3.0)
        ),
    }
    valid_until = least("next_hour", add_seconds("hour_start", _FEATURE_MAX_AGE_S))
    known_at = explode(
        sequence(
            add_seconds("hour_start", HOUR_S), valid_until, expr("INTERVAL 1 HOUR")
        )
    )
    return rolling_stats.withColumns(features).select(
        "sensor_id", known_at.alias("known_at"), *_FEATURES
    )


def _compute_hourly_stats(readings: DataFrame) -> DataFrame:
    """Compute count, mean, min, max, standard deviation and distance from the room median per sensor and hour."""
    temperature = col("temperature_c")
    reading_count = col("readings")
    mean = col("mean_c")
    # The room is only used as a grouping key, and a numeric hash aggregates faster than a string.
    room_hash = when(isnotnull("location_name"), xxhash64("location_name"))
    hourly_stats = materialize(
        usable_readings(readings, "location_name")
        .groupBy("sensor_id", floor_time("event_time", HOUR_S).alias("hour_start"))
        .agg(
            when(F.min(room_hash) == F.max(room_hash), F.max(room_hash)).alias(
                "location_name"
            ),
            count("*").alias("readings"),
            deterministic_mean(temperature).alias("mean_c"),
            deterministic_mean(rint(temperature * temperature * 1000) / 1000).alias(
                "mean_square"
            ),
            F.min(temperature).alias("low_c"),
            F.max(temperature).alias("high_c"),
        )
    )
    room_medians = compute_room_medians(
        hourly_stats.filter(isnotnull("location_name"))
    ).filter(col("sensors") >= _MIN_PEERS)
    variance = try_divide(
        F.abs(col("mean_square") - mean * mean) * reading_count, reading_count - 1
    )
    joined = hourly_stats.join(room_medians, ["location_name", "hour_start"], "left")
    return joined.withColumns(
        {"spread": sqrt(variance), "room_gap": F.abs(mean - col("room_median_c"))}
    )


def _add_rolling_features(hourly_stats: DataFrame) -> DataFrame:
    """Add rolling aggregates, since a single anomalous hour is more often a spike than a fault."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("second")

    def trailing_window(hours: int) -> WindowSpec:
        return sensor_window.rangeBetween(-(hours - 1) * HOUR_S, 0)

    numbered = hourly_stats.withColumn("second", unix_seconds("hour_start")).withColumn(
        "age", row_number().over(sensor_window)
    )
    first_day_mean = avg(when(col("age") <= 24, col("mean_c"))).over(
        rows_through_current(sensor_window)
    )
    rolling_stats = numbered.withColumns(
        {
            "recent_range": F.max("high_c").over(trailing_window(2))
            - F.min("low_c").over(trailing_window(2)),
            "recent_readings": F.sum("readings").over(trailing_window(2)),
            "mean_spread": avg(clamp(col("spread"), 0.0, 2.0)).over(trailing_window(3)),
            "least_spread": F.min("spread").over(trailing_window(2)),
            "least_room_gap": F.min("room_gap").over(trailing_window(2)),
            "first_day_gap": F.abs(col("mean_c") - first_day_mean),
            "next_hour": lead("hour_start").over(sensor_window),
        }
    )
    return rolling_stats.withColumn(
        "lasting_gap", F.min("first_day_gap").over(trailing_window(9))
    )


def _min_max_scale(value: Column, lower: float, upper: float) -> Column:
    return clamp((value - lower) / (upper - lower), 0.0, 1.0)


def area_under_roc(predictions: DataFrame) -> DataFrame:
    """Return a single row with the class counts and ROC AUC, giving tied scores half credit."""
    score_counts = predictions.groupBy("fault_probability").agg(
        count_if("faulty").alias("faulty"), count_if(~col("faulty")).alias("sound")
    )
    ranked = SkewAwareWindow(predictions, [], ["fault_probability"]).scan(
        score_counts, sound_below=sum_before("sound")
    )
    u_statistic = F.sum(col("faulty") * (col("sound_below") + col("sound") / 2))
    return ranked.agg(
        F.sum("faulty").alias("faulty_verdicts"),
        F.sum("sound").alias("sound_verdicts"),
        try_divide(try_divide(u_statistic, F.sum("faulty")), F.sum("sound")).alias(
            "area_under_roc"
        ),
    )
