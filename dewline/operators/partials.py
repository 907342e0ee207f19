"""Merge the partial aggregates that separate workers flushed for the same windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dewline.functions.numbers import all_finite
from dewline.functions.times import floor_time
from dewline.operators.statistics import merge_totals, partial_totals, to_aggregates
from dewline.operators.windows import DEFAULT_POLICY, WindowPolicy


def merged_partials(
    partials: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Merge partials per sensor and window, deduplicating retried writes. Empty windows have null statistics."""
    aligned = policy.assign(partials.distinct(), "window_start")
    return to_aggregates(merge_totals(partial_totals(aligned)), policy)


def compute_window_sums(partials: DataFrame) -> DataFrame:
    """Sum the non-empty, finite partials per sensor and window, the finest grain of the rollup."""
    has_finite_values = all_finite("temperature_sum", "temperature_max", "humidity_sum")
    valid_partials = partials.filter(
        (col("event_count") > 0) & has_finite_values
    ).distinct()
    sums = valid_partials.groupBy(
        "sensor_id", col("window_start").alias("period_start")
    ).agg(*_rollup_aggregates())
    return sums.withColumn("windows", lit(1))


def roll_up(sums: DataFrame, period_s: int) -> DataFrame:
    """Roll sums up to a coarser period. Each level keeps its sums to avoid averaging averages."""
    by_period = sums.groupBy(
        "sensor_id", floor_time("period_start", period_s).alias("period_start")
    )
    return by_period.agg(
        F.sum("windows").alias("windows"), *_rollup_aggregates()
    ).withColumns(
        {
            "avg_temperature_c": col("temperature_sum") / col("event_count"),
            "avg_humidity_pct": col("humidity_sum") / col("event_count"),
        }
    )


def _rollup_aggregates() -> list[Column]:
    sums = [
        F.sum(name).alias(name)
        for name in ("event_count", "temperature_sum", "humidity_sum")
    ]
    return [*sums, F.max("temperature_max").alias("temperature_max")]
