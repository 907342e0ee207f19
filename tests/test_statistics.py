"""Tests for batch windowing, deduplication and statistics."""

from __future__ import annotations

import math
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from dewline.functions.numbers import round_hundredths
from dewline.jobs.aggregation import backfill, publish_corrections
from dewline.jobs.incremental import IncrementalStats
from dewline.operators.changelog import get_current_results
from dewline.operators.dedup import distinct_events
from dewline.operators.windows import WindowPolicy
from dewline.schemas import AGGREGATE_FIELDS
from dewline.sources.topics import FolderTopic
from tests.support import (
    make_timed_records,
    assert_same_rows,
    at,
    format_window_bound,
    make_event,
    create_df,
    make_sequential_records,
    corrupt_files,
    to_tuples,
    write_file,
)


def test_window_policy_rejects_zero_duration():
    with pytest.raises(ValueError):
        WindowPolicy(window_s=0)


def assert_rounds_like_python(spark, values):
    rounded_df = create_df(spark, enumerate(values), "id int, x double").select(
        "id", round_hundredths(col("x"))
    )
    assert_same_rows(
        rounded_df, enumerate(round(value, 2) for value in values), tolerance=0
    )


def test_apparent_ties_round_by_exact_binary_value(spark):
    assert_rounds_like_python(
        spark,
        [n / 200 for n in range(-20_001, 300_000, 26)] + [0.005, -0.005, 2.675, 25.125],
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(), min_size=100, max_size=200))
def test_rounding_matches_python_for_any_double(spark, values):
    assert_rounds_like_python(spark, values)


def test_second_backfill_overwrites_tables_and_appends_to_changelog(spark, tmp_path):
    first_run_rows = to_tuples(
        backfill(
            create_df(
                spark, make_sequential_records(make_event("old", -86_400), None, None)
            ),
            str(tmp_path),
        )
    )
    second_run_df = backfill(
        create_df(
            spark,
            make_sequential_records(make_event("a"), make_event("b", 86_400), None),
        ),
        str(tmp_path),
    )

    partitions = sorted(
        path.name for path in (tmp_path / "window_stats").glob("window_date=*")
    )
    assert partitions == ["window_date=2026-09-09", "window_date=2026-09-10"]
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 1
    published_df = get_current_results(FolderTopic(f"{tmp_path}/changelog").read(spark))
    assert_same_rows(
        published_df.select(*AGGREGATE_FIELDS),
        first_run_rows + to_tuples(second_run_df),
    )


def test_max_records_counts_invalid_and_duplicate_records(spark, tmp_path):
    records_df = create_df(
        spark,
        reversed(
            make_sequential_records(
                None, make_event("a"), make_event("a"), make_event("b")
            )
        ),
    )
    assert backfill(records_df, str(tmp_path), max_records=3).first()["count"] == 1


def test_corrections_use_same_changelog_keys_as_streaming(spark, tmp_path):
    log = make_timed_records(
        (5, make_event("a")),
        (120, make_event("b")),
        (125, make_event("c", 70)),
        (900, make_event("c", 70)),
    )
    publish_corrections(create_df(spark, log), str(tmp_path))
    published_df = get_current_results(FolderTopic(f"{tmp_path}/changelog").read(spark))
    assert_same_rows(
        published_df.select("changelog_key", "count"),
        [(f"s1|{format_window_bound(0)}", 2)],
    )


def test_incremental_run_skips_processed_records_and_dates_despite_idle_partition(
    spark, tmp_path
):
    job = IncrementalStats(spark, f"{tmp_path}/output")
    archive = FolderTopic(f"{tmp_path}/log")
    log = [
        (min(second, 1), second, at(second), None, make_event(seconds=second))
        for second in (0, 100, 200)
    ]
    files = [
        Path(write_file(tmp_path / "log" / f"{record[1]}.parquet", [record]))
        for record in log
    ]
    job.run(archive.read(spark))

    # Corrupt the data pages but keep the Parquet footer intact, so the file can be skipped but not read.
    files[1].write_bytes(b"PAR1" + b"\xff" * 200 + files[1].read_bytes()[204:])
    corrupt_files(tmp_path, "output/seen_events/**/*.parquet")
    write_file(
        tmp_path / "log" / "new.parquet",
        [(1, 300, at(86_400), None, make_event(seconds=86_400))],
    )
    job.run(archive.read(spark))
    assert job.results().count() == 4
