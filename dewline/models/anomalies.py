"""Anomaly detection using a per-sensor bivariate Gaussian baseline of temperature and humidity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, var_pop, when

from dewline.functions.numbers import all_finite
from dewline.operators.readings import is_plausible_humidity, usable_readings
from dewline.schemas import MEASURE_COLUMNS

# Prevents a zero-variance baseline from giving every deviation an infinite score.
_VARIANCE_REGULARIZATION = 0.01
# The 99.9th percentile of scores for Gaussian events (chi-squared with two degrees of freedom).
ANOMALY_THRESHOLD = 13.8


def fit_sensor_baselines(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Compute the means and covariances for each sensor with at least ``min_readings`` complete readings."""
    valid_readings = usable_readings(
        readings.filter(is_plausible_humidity()), "humidity_pct"
    )
    baselines = valid_readings.groupBy("sensor_id").agg(
        count("*").alias("readings"),
        avg("temperature_c").alias("temperature_mean"),
        avg("humidity_pct").alias("humidity_mean"),
        (var_pop("temperature_c") + _VARIANCE_REGULARIZATION).alias(
            "temperature_variance"
        ),
        (var_pop("humidity_pct") + _VARIANCE_REGULARIZATION).alias("humidity_variance"),
        covar_pop(*MEASURE_COLUMNS).alias("covariance"),
    )
    return baselines.filter(col("readings") >= min_readings)


def score_events(
    events: DataFrame, baselines: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add the squared Mahalanobis distance as ``score``, and an ``anomalous`` flag.

    Both are null if the sensor has no baseline or a measurement is null or non-finite.
    """
    # Decompose into two squared terms: the temperature deviation and the residual of humidity regressed on it.
    slope = col("covariance") / col("temperature_variance")
    temperature_delta = col("temperature_c") - col("temperature_mean")
    humidity_residual = (
        col("humidity_pct") - col("humidity_mean") - slope * temperature_delta
    )
    residual_variance = col("humidity_variance") - slope * col("covariance")
    score = (
        temperature_delta * temperature_delta / col("temperature_variance")
        + humidity_residual * humidity_residual / residual_variance
    )
    scored = events.join(baselines, "sensor_id", "left").select(
        *events.columns, when(all_finite(*MEASURE_COLUMNS), score).alias("score")
    )
    return scored.withColumn("anomalous", col("score") > threshold)
