"""Check that every query with a reference SQL definition returns the same result as that SQL."""

from __future__ import annotations

import pytest

from dewline.plans.catalog import named_queries
from dewline.plans.definitions import list_sql_definitions
from tests.support import assert_matches_reference_sql, at

QUERIES_WITH_REFERENCE_SQL = [
    name for name in named_queries() if name in list_sql_definitions()
]
# Together, these queries cover every table and every type of invalid record in the sample data.
SAMPLE_DATA_QUERIES = [
    "decode_records",
    "valid_readings",
    "quarantine_rejects",
    "schema_drift_profile",
    "backfill_window_stats",
    "stream_window_stats",
    "consume_aggregates",
    "store_reconciliation",
    "merge_partials",
    "reporting_gaps",
    "calibration_matches",
    "temperature_spikes",
    "smoothed_temperature",
    "sensor_pair_correlation",
    "climate_zones",
]
# The default timestamps target the sample data; the edge-case tables cover a different date.
EDGE_CASE_TIME_PARAMS = {
    "changelog_as_of": {"instant": at(59)},
    "retire_old_windows": {"cut": at(4860)},
}


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases_with_hot_key_splitting(
    spark, awkward_dir, tiny_slices, name
):
    time_params = EDGE_CASE_TIME_PARAMS.get(name, {})
    assert_matches_reference_sql(
        named_queries()[name](spark, awkward_dir, **time_params),
        name,
        awkward_dir,
        **time_params,
    )


@pytest.mark.parametrize(
    "name",
    [
        (
            name
            if name in SAMPLE_DATA_QUERIES
            else pytest.param(name, marks=pytest.mark.slow)
        )
        for name in QUERIES_WITH_REFERENCE_SQL
    ],
)
def test_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_reference_sql(
        named_queries()[name](spark, sample_dir), name, sample_dir
    )
