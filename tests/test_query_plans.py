"""Tests for physical plan properties that affect query scalability."""

from __future__ import annotations

import re

import pytest

from dewline.plans.catalog import named_queries
from dewline.session import settings


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            named_queries()[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "valid_readings",
        "run_accounting",
        "lateness_allowance_sweep",
        "location_minute_stats",
        "store_reconciliation",
    ],
)
def test_records_are_parsed_once_in_jvm(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(ArrayType(VariantType") == 1
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_partial_deduplication_runs_before_shuffle(plan_of):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial",
        plan_of("distinct_events"),
    )


def test_fleet_clock_avoids_single_partition_bottleneck(plan_of):
    assert not re.search(
        r"Exchange SinglePartition.*\n.*(Scan|Project|Join)",
        plan_of("lateness_classes"),
    )


def test_key_counts_scan_only_key_column(plan_of):
    assert set(re.findall(r"ReadSchema: (\S+)", plan_of("approx_chatty_keys"))) == {
        "struct<msg_key:binary>"
    }


def test_readings_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    scan = re.search("FileScan.*", plan_of("daily_dew_points"))[0]
    assert "LessThanOrEqual(temperature_c,80.0)" in scan and "emitted_at" not in scan


def test_session_time_zone_does_not_affect_results(spark, sample_dir):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert (
            named_queries()["merge_partials"](spark, sample_dir)
            .first()
            .window_start.endswith(":00+00:00")
        )
