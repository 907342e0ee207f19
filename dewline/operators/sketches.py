"""Approximate aggregations using mergeable sketches, for metrics whose exact values would shuffle every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    to_date,
    xxhash64,
)

from dewline.functions.columns import hash_prefixed_keys
from dewline.functions.times import (
    MICROS_PER_SECOND,
    MINUTE_S,
    floor_time,
    micros_between,
)
from dewline.operators.dedup import EVENT_KEY
from dewline.operators.readings import clean_room_readings

# 2^14 HyperLogLog registers: 8 kB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def build_activity_sketches(events: DataFrame, period_s: int) -> DataFrame:
    """Compute the record count and HyperLogLog sketches of distinct sensors and events per arrival period."""
    return events.groupBy(
        floor_time("appended_at", period_s).alias("period_start")
    ).agg(
        count("*").alias("records"),
        hll_sketch_agg(xxhash64("sensor_id"), _REGISTER_BITS).alias("sensors"),
        hll_sketch_agg(xxhash64(*EVENT_KEY), _REGISTER_BITS).alias("events"),
    )


def merge_sketches(sketches: DataFrame, period_s: int) -> DataFrame:
    """Roll up sketches to longer periods. A sensor or event seen in several merged periods is counted once."""
    return sketches.groupBy(
        floor_time("period_start", period_s).alias("period_start")
    ).agg(
        F.sum("records").alias("records"),
        *[hll_union_agg(name).alias(name) for name in ("sensors", "events")],
    )


def estimate_activity(sketches: DataFrame, grain: str) -> DataFrame:
    return sketches.select(
        lit(grain).alias("grain"),
        "period_start",
        "records",
        hll_sketch_estimate("sensors").alias("sensor_estimate"),
        hll_sketch_estimate("events").alias("event_estimate"),
    )


def estimate_temperature_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per room and day."""
    dated_df = clean_room_readings(readings).withColumn(
        "utc_date", to_date("event_time")
    )
    by_room_day = dated_df.groupBy(*hash_prefixed_keys("location_name", "utc_date"))
    summary = by_room_day.agg(
        count("*").alias("readings"),
        percentile_approx("temperature_c", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return summary.select(
        "location_name",
        "utc_date",
        "readings",
        *_named_quantiles("p05_c", "p50_c", "p95_c"),
    )


def estimate_delay_quantiles(events: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay in seconds from event time to broker append time, per arrival minute."""
    delay = micros_between("event_time", "appended_at") / MICROS_PER_SECOND
    summary = events.groupBy(
        floor_time("appended_at", MINUTE_S).alias("arrival_minute")
    ).agg(
        count("*").alias("records"),
        percentile_approx(delay, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max(delay).alias("max_delay_s"),
    )
    return summary.select(
        "arrival_minute",
        "records",
        *_named_quantiles("p50_s", "p90_s", "p99_s"),
        "max_delay_s",
    )


def _named_quantiles(*names: str) -> list[Column]:
    return [col("quantiles")[index].alias(name) for index, name in enumerate(names)]
