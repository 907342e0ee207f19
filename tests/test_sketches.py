"""Tests that approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import math

from dewline.plans import climate, feed_health
from tests.support import query_reference_pandas_df, to_tuples


def assert_within_rank_error(estimates, values, probabilities, rank_error):
    sorted_values, size = sorted(values), len(values)
    for estimate, p in zip(estimates, probabilities, strict=True):
        min_rank = max(math.floor((p - rank_error) * size), 1)
        max_rank = min(math.ceil((p + rank_error) * size), size)
        assert (
            sorted_values[min_rank - 1] - 1e-6
            <= estimate
            <= sorted_values[max_rank - 1] + 1e-6
        )


def test_approx_active_counts_are_within_tolerance(spark, sample_dir):
    arrivals = query_reference_pandas_df("arrivals", sample_dir)
    records_by_period = {
        (grain, start): records
        for grain, unit in (("minute", "min"), ("hour", "h"))
        for start, records in arrivals.groupby(arrivals.appended_at.dt.floor(unit))
    }
    for grain, start, count, *estimates in to_tuples(
        feed_health.approx_active_counts(spark, sample_dir)
    ):
        records = records_by_period.pop((grain, start))
        exact_counts = records.sensor_id.nunique(), len(
            records.drop_duplicates(["sensor_id", "window_start", "event_id"])
        )
        assert count == len(records)
        assert all(
            abs(estimate - exact) <= max(2, 0.05 * exact)
            for estimate, exact in zip(estimates, exact_counts)
        )
    assert not records_by_period


def test_approx_delay_quantiles_are_within_rank_error(spark, sample_dir):
    arrivals = query_reference_pandas_df("arrivals", sample_dir)
    delays = (arrivals.appended_at - arrivals.event_time).dt.total_seconds()
    delays_by_minute = dict(list(delays.groupby(arrivals.appended_at.dt.floor("min"))))
    for minute, count, *estimates, max_delay in to_tuples(
        feed_health.approx_delay_quantiles(spark, sample_dir)
    ):
        values = delays_by_minute.pop(minute)
        assert count == len(values) and math.isclose(max_delay, values.max())
        assert_within_rank_error(estimates, values, (0.5, 0.9, 0.99), 0.005)
    assert not delays_by_minute


def test_approx_temperature_quantiles_are_within_rank_error(spark, sample_dir):
    readings = query_reference_pandas_df("usable_readings", sample_dir)
    temperatures_by_room_day = dict(
        list(
            readings.groupby(
                ["location_name", readings.event_time.dt.date]
            ).temperature_c
        )
    )
    for room, day, count, *estimates in to_tuples(
        climate.approx_temperature_quantiles(spark, sample_dir)
    ):
        values = temperatures_by_room_day.pop((room, day))
        assert count == len(values)
        assert_within_rank_error(estimates, values, (0.05, 0.5, 0.95), 0.01)
    assert not temperatures_by_room_day
