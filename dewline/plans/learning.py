"""Queries that fit a model to the logger readings and apply it.

Queries with an ``output`` parameter save their model and its report to that folder, or to scratch space by default.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.models import zones
from dewline.models.bias import fit_biases
from dewline.models.climates import cluster_sensors
from dewline.models.faults import classify_inspections
from dewline.models.forecast import forecast_temperatures
from dewline.models.humidity import impute_humidity
from dewline.models.levels import segment_by_level_shifts
from dewline.sources.storage import scratch_path
from dewline.sources.tables import read_table

# Train/test split: models are trained on data before this timestamp and evaluated on the rest.
TRAINING_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)


def sensor_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sensor correlations within each room to find redundant or detached sensors."""
    return zones.compute_pairwise_correlations(
        read_table(spark, data_dir, "sensor_readings")
    )


def sensor_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's most and least correlated peer in its room, avoiding quadratic all-pairs output."""
    return zones.summarize_partners(read_table(spark, data_dir, "sensor_readings"))


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each room into zones, defined as connected components of correlated sensors."""
    return zones.climate_zones(read_table(spark, data_dir, "sensor_readings"))


def sensor_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate each sensor's constant bias and the true room temperatures."""
    return fit_biases(read_table(spark, data_dir, "sensor_readings"))


def level_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each sensor's time series at persistent level shifts."""
    return segment_by_level_shifts(read_table(spark, data_dir, "sensor_readings"))


def sensor_climate_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5, output: str | None = None
) -> DataFrame:
    """Cluster sensors by climate so that thresholds can be set per cluster."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return cluster_sensors(
        readings, output or scratch_path(spark, "climates"), clusters
    )


def humidity_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing or out-of-range humidity values from each sensor's temperature."""
    return impute_humidity(
        read_table(spark, data_dir, "sensor_readings"),
        output or scratch_path(spark, "humidity"),
    )


def temperature_forecast(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Forecast each sensor's mean temperature one hour ahead."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return forecast_temperatures(
        readings, output or scratch_path(spark, "forecast"), cut
    )


def sensor_fault_classifier(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Predict the probability of a sensor fault for each inspection from ``cut`` onward."""
    inspections = read_table(spark, data_dir, "sensor_inspections")
    readings = read_table(spark, data_dir, "sensor_readings")
    return classify_inspections(
        inspections, readings, output or scratch_path(spark, "faults"), cut
    )
