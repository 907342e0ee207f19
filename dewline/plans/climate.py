"""Queries on climate measurements per sensor and per room."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dewline.jobs.curation import curate
from dewline.operators import rooms, series
from dewline.operators.calibration import match_inspections
from dewline.operators.dedup import distinct_events
from dewline.operators.sketches import estimate_temperature_quantiles
from dewline.operators.smoothing import smooth
from dewline.sources.storage import scratch_path
from dewline.sources.tables import read_event_records, read_table


def location_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature and humidity statistics per room and minute, including the hottest sensor."""
    return rooms.compute_room_window_stats(
        distinct_events(read_event_records(spark, data_dir))
    )


def hottest_windows(spark: SparkSession, data_dir: str, per_room: int = 5) -> DataFrame:
    """Return each room's hottest one-minute sensor windows from the serving table."""
    store = read_table(spark, data_dir, "aggregate_store")
    registry = read_table(spark, data_dir, "sensor_registry")
    return rooms.find_hottest_windows(store, registry, per_room)


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor with its room's hourly median to distinguish a faulty sensor from a hot room."""
    return rooms.compare_with_peers(read_table(spark, data_dir, "sensor_readings"))


def daily_dew_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dew points per room and day to identify condensation risk."""
    return rooms.daily_dew_points(read_table(spark, data_dir, "sensor_readings"))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per room and day."""
    return estimate_temperature_quantiles(
        read_table(spark, data_dir, "sensor_readings")
    )


def heat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained periods in which a sensor stayed above the temperature limit."""
    return series.heat_episodes(read_table(spark, data_dir, "sensor_readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a sensor reported the same temperature for at least an hour."""
    return series.find_stuck_runs(read_table(spark, data_dir, "sensor_readings"))


def sensor_room_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each sensor's room history from its readings, since the registry does not record moves."""
    return series.find_room_stays(read_table(spark, data_dir, "sensor_readings"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers relative to each sensor's previous three hours of readings."""
    return series.detect_spikes(read_table(spark, data_dir, "sensor_readings"))


def regular_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to 15-minute intervals, interpolating only across short gaps."""
    return series.resample(read_table(spark, data_dir, "sensor_readings"))


def time_weighted_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means and time above the limit, time-weighted so that bursts of readings do not bias them."""
    return series.compute_time_weighted_daily_means(
        read_table(spark, data_dir, "sensor_readings")
    )


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing with a 30-minute half-life to each sensor's time series."""
    return smooth(read_table(spark, data_dir, "sensor_readings"))


def calibration_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each inspection to the sensor's latest preceding reading and compute the sensor's error."""
    inspections = read_table(spark, data_dir, "sensor_inspections")
    return match_inspections(
        inspections, read_table(spark, data_dir, "sensor_readings")
    )


def curate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, label their quality, and calibrate good readings using the most recent inspection."""
    readings, inspections = (
        read_table(spark, data_dir, name)
        for name in ("sensor_readings", "sensor_inspections")
    )
    return curate(readings, inspections, scratch_path(spark, "curation")).select(
        "reading_id",
        "sensor_id",
        "event_time",
        "temperature_c",
        "quality",
        "inspection_id",
        "calibrated_c",
    )
