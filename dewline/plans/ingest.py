"""Queries on the raw event log: decoding, validation, quarantine and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from dewline.jobs.quarantine import quarantine, recover
from dewline.operators import dedup
from dewline.operators.contract import (
    EVENT_COLUMNS,
    with_violated_rule,
    get_rejected_records,
    parse_valid_events,
)
from dewline.operators.profiling import profile_values, profile_fields
from dewline.operators.rejects import sample_rejects
from dewline.operators.windows import DEFAULT_POLICY, WINDOW_KEY
from dewline.schemas import MEASURE_COLUMNS, POSITION_COLUMNS
from dewline.sources.storage import materialize, scratch_path
from dewline.sources.tables import read_event_records


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each record's value is valid UTF-8 and JSON, and profile its contents."""
    return profile_values(read_event_records(spark, data_dir))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record and report the first contract rule it violates, if any."""
    return with_violated_rule(read_event_records(spark, data_dir)).select(
        *POSITION_COLUMNS, isnull("rule").alias("valid"), "rule"
    )


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records as flattened, typed rows, including duplicates."""
    return parse_valid_events(read_event_records(spark, data_dir)).select(
        *POSITION_COLUMNS, *EVENT_COLUMNS
    )


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and return each with its rejection reason and hex-encoded value."""
    rejected_df = quarantine(
        read_event_records(spark, data_dir), scratch_path(spark, "quarantine")
    )
    return rejected_df.select(
        *POSITION_COLUMNS, "rule", "reason", F.hex("msg_value").alias("raw_hex")
    )


def recover_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected records that pass validation after known producer errors are repaired."""
    recovered_df = recover(
        get_rejected_records(read_event_records(spark, data_dir)),
        scratch_path(spark, "recovery"),
    )
    return recovered_df.select(
        *POSITION_COLUMNS,
        "original_rule",
        "event_id",
        "sensor_id",
        "event_time",
        "emitted_at",
        *MEASURE_COLUMNS,
    )


def reject_review_sample(
    spark: SparkSession, data_dir: str, per_rule: int = 20, seed: int = 42
) -> DataFrame:
    """Return a reproducible sample of rejected records, stratified by rule so rare errors are reviewed too."""
    rejected_df = materialize(
        get_rejected_records(read_event_records(spark, data_dir)).select(
            *POSITION_COLUMNS, "rule"
        )
    )
    return sample_rejects(rejected_df, per_rule, seed)


def schema_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed field names and JSON types, and whether the contract defines them."""
    return profile_fields(read_event_records(spark, data_dir))


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by sensor, window and event ID, keeping the first arrival."""
    events = dedup.distinct_events(read_event_records(spark, data_dir))
    return events.select(
        *WINDOW_KEY,
        "event_id",
        *POSITION_COLUMNS,
        "appended_at",
        "event_time",
        "location_name",
        *MEASURE_COLUMNS,
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dropped duplicate with its original record and whether the two conflict."""
    return dedup.find_duplicates(
        DEFAULT_POLICY.assign(parse_valid_events(read_event_records(spark, data_dir)))
    )


def event_id_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs reused across windows or sensors, e.g. after a producer restart."""
    return dedup.find_reused_ids(
        dedup.distinct_events(read_event_records(spark, data_dir))
    )
