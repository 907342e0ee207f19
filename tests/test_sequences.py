"""Tests that compare skew-aware operators with plain Python reference implementations."""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from dewline.operators import sequences
from dewline.operators.components import find_connected_components
from dewline.operators.limits import numbered_head
from dewline.operators.sequences import SLICE, SkewAwareWindow
from dewline.session import settings
from tests.support import assert_same_rows, create_df, to_tuples


@pytest.fixture(scope="module")
def series():
    rng = Random(5)
    lengths = {
        "hot": 900,
        None: 400,
        "single": 1,
        **{f"cold{n}": 12 for n in range(30)},
    }
    random_series = {
        key: [rng.choice([1, 1, 1, 2, n]) for n in range(size)]
        for key, size in lengths.items()
    }
    return random_series | {"constant": [7] * 300}


@pytest.fixture
def rows(spark, series):
    records = [
        (key, position, value)
        for key, values in series.items()
        for position, value in enumerate(values)
    ]
    Random(6).shuffle(records)
    return create_df(spark, records, "key string, place int, value int")


def test_only_hot_keys_are_split_into_balanced_slices(rows, tiny_slices):
    slice_sizes = Counter(
        to_tuples(
            SkewAwareWindow(rows, ["key"], ["place"]).sliced(rows).select("key", SLICE)
        )
    )
    assert max(slice_sizes.values()) < rows.count() / 16
    assert {key for key, slice_id in slice_sizes if slice_id > 0} == {
        "hot",
        None,
        "constant",
    }


def test_plan_stays_small_with_thousands_of_slices(spark, tiny_slices, capsys):
    df = spark.range(40_000)
    with settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        window = SkewAwareWindow(df, [], ["id"])
    counts_df = window.scan(df, earlier=sequences.count_before())
    counts_df.explain()
    assert len(capsys.readouterr().out) < 50_000
    assert counts_df.filter("earlier <> id").isEmpty()


def test_scans_are_exact_across_slice_boundaries(rows, series, tiny_slices):
    result_df = SkewAwareWindow(rows, ["key"], ["place"]).scan(
        rows,
        count=sequences.count_before(),
        total=sequences.count_all(),
        sum=sequences.sum_before("value"),
        peak=sequences.max_before("value"),
        first=sequences.first_value("value"),
        next=sequences.next_value("value"),
        last_rare=sequences.previous_value(
            when(col("value").between(100, 120), col("value"))
        ),
    )

    def compute_expected(values, position):
        preceding = values[:position]
        following = values[position + 1 :]
        rare_values = [value for value in preceding if 100 <= value <= 120]
        neighbours = following[0] if following else None, (
            rare_values[-1] if rare_values else None
        )
        return (
            position,
            len(values),
            sum(preceding),
            max(preceding, default=None),
            values[0],
            *neighbours,
        )

    expected = [
        (key, n, value, *compute_expected(values, n))
        for key, values in series.items()
        for n, value in enumerate(values)
    ]
    assert_same_rows(result_df, expected)


def test_runs_are_merged_across_slice_boundaries(rows, series, tiny_slices):
    result_df = SkewAwareWindow(rows, ["key"], ["place"]).runs(
        rows,
        continues=lambda previous, current: previous["value"] == current["value"],
        keep=col("size") >= 3,
        totals={"size": (F.sum, lit(1))},
    )
    runs = [
        (key, [position for position, _ in run])
        for key, values in series.items()
        for _, run in groupby(enumerate(values), lambda item: item[1])
    ]
    expected = [
        (key, positions[0], positions[-1], len(positions))
        for key, positions in runs
        if len(positions) >= 3
    ]
    assert_same_rows(
        result_df.select("key", "first.place", "last.place", "size"), expected
    )


@pytest.mark.parametrize(
    ("limit", "kept"),
    [(3, 3), (12_000, 12_000), (99_000, 15_000), (0, 15_000), (-1, 15_000)],
)
def test_numbered_head_handles_small_large_and_disabled_limits(spark, limit, kept):
    df = spark.range(15_000).select((col("id") * 7919 % 15_000).alias("place"))
    assert_same_rows(
        numbered_head(df, ["place"], limit, "number"), [(n, n + 1) for n in range(kept)]
    )


def test_finds_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = Random(2).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(199, leaf) for leaf in range(100, 150)],
        (300, 300),
        (100, 199),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 150), 199)
    ]
    assert_same_rows(
        find_connected_components(create_df(spark, edges, "a int, b int")), expected
    )
