"""Rollups for long-term storage, with each coarser grain aggregated from the stored finer grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dewline.functions.times import DAY_S, HOUR_S, MINUTE_S
from dewline.operators.partials import roll_up, compute_window_sums
from dewline.operators.sketches import (
    estimate_activity,
    build_activity_sketches,
    merge_sketches,
)
from dewline.sources.storage import store


def roll_up_partials(partials: DataFrame, output: str) -> DataFrame:
    """Write ``hourly`` and ``daily`` statistics per sensor, and return their union with a ``grain`` column."""
    hourly_df = store(
        roll_up(compute_window_sums(partials), HOUR_S), f"{output}/hourly"
    )
    daily_df = store(roll_up(hourly_df, DAY_S), f"{output}/daily")
    rollups_df = hourly_df.withColumn("grain", lit("hour")).unionByName(
        daily_df.withColumn("grain", lit("day"))
    )
    return rollups_df.select(
        "sensor_id",
        "grain",
        "period_start",
        "windows",
        "event_count",
        "avg_temperature_c",
        col("temperature_max").alias("max_temperature_c"),
        "avg_humidity_pct",
    )


def sketch_activity(events: DataFrame, output: str) -> DataFrame:
    """Write ``minute_sketches`` and use them to estimate distinct sensor and event counts per minute and hour."""
    minute_sketches = store(
        build_activity_sketches(events, MINUTE_S), f"{output}/minute_sketches"
    )
    hour_sketches = merge_sketches(minute_sketches, HOUR_S)
    return estimate_activity(minute_sketches, "minute").unionByName(
        estimate_activity(hour_sketches, "hour")
    )
