"""Queries for event feed health: data loss, lateness, routing, clock skew and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dewline.jobs.summaries import sketch_activity
from dewline.operators import fleet
from dewline.operators.accounting import count_outcomes, count_outcomes_per_sensor
from dewline.operators.contract import check_records, parse_valid_events
from dewline.operators.dedup import distinct_events
from dewline.operators.lateness import (
    compute_lateness_losses,
    classify_arrivals,
    compute_clock_offsets,
    compute_state_sizes,
)
from dewline.operators.routing import (
    find_hot_keys,
    compute_partition_load,
    audit_sensor_routing,
)
from dewline.operators.sketches import estimate_delay_quantiles
from dewline.operators.windows import DEFAULT_POLICY
from dewline.sources.storage import scratch_path
from dewline.sources.tables import read_event_records, read_table


def run_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a run's records by outcome: rejected (per rule), expired, duplicate or counted."""
    return count_outcomes(check_records(read_event_records(spark, data_dir)))


def sensor_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, expired, duplicate, late and on-time records per sensor."""
    return count_outcomes_per_sensor(check_records(read_event_records(spark, data_dir)))


def lateness_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each arrival as on time, late or expired by the broker, fleet and per-sensor clocks."""
    return classify_arrivals(parse_valid_events(read_event_records(spark, data_dir)))


def lateness_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data loss for each candidate allowed-lateness threshold."""
    return compute_lateness_losses(
        parse_valid_events(read_event_records(spark, data_dir))
    )


def live_state_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows and event IDs in the live job's state per minute, for sizing its state store."""
    return compute_state_sizes(parse_valid_events(read_event_records(spark, data_dir)))


def sensor_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's clock offset by comparing its send timestamps with the broker timestamps."""
    return compute_clock_offsets(distinct_events(read_event_records(spark, data_dir)))


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load skew across the topic's partitions and the hottest key in each."""
    return compute_partition_load(read_table(spark, data_dir, "event_log"))


def key_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each sensor's events use its own message key, stay in one partition and arrive in order."""
    return audit_sensor_routing(parse_valid_events(read_event_records(spark, data_dir)))


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare events with the registry to find silent, unregistered and relocated sensors."""
    return fleet.check_registry_coverage(
        read_table(spark, data_dir, "sensor_registry"),
        parse_valid_events(read_event_records(spark, data_dir)),
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each sensor's time series relative to its reporting interval."""
    events = distinct_events(read_event_records(spark, data_dir))
    return fleet.reporting_gaps(events, read_table(spark, data_dir, "sensor_registry"))


def sensor_send_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's send rate with its configured interval and flag IDs shared by multiple devices."""
    events = distinct_events(read_event_records(spark, data_dir))
    return fleet.compute_send_rates(
        events, read_table(spark, data_dir, "sensor_registry")
    )


def approx_active_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct sensors and events per arrival minute and hour, using sketches stored in ``output``."""
    events = DEFAULT_POLICY.assign(
        parse_valid_events(read_event_records(spark, data_dir))
    )
    return sketch_activity(events, output or scratch_path(spark, "activity"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-minute quantiles of the delay between event time and arrival at the broker."""
    return estimate_delay_quantiles(
        parse_valid_events(read_event_records(spark, data_dir))
    )


def approx_chatty_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys that account for a disproportionate share of the topic's records."""
    return find_hot_keys(read_table(spark, data_dir, "event_log"))
