"""Exponential smoothing of irregular time series without row-by-row iteration.

The recurrence ``s = w * s_prev + (1 - w) * x``, with ``w`` halving every half-life, unrolls to a sum: each
point contributes ``(1 - w) * x``, which decays with age. Rescaled to a common origin, this is a running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    first,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    struct,
    when,
)

from dewline.functions.columns import rows_before_current, record, rows_through_current
from dewline.functions.times import (
    MICROS_PER_SECOND,
    MINUTE_S,
    floor_time,
    micros_between,
)
from dewline.operators.sequences import SLICE, SkewAwareWindow
from dewline.operators.series import build_time_series

# Reset the origin at this interval to keep the scale factors from overflowing. Contributions older than
# one full epoch have decayed far below double precision.
_HALF_LIVES_PER_EPOCH = 128


def smooth(readings: DataFrame, half_life_s: int = 30 * MINUTE_S) -> DataFrame:
    """Return each sensor's time series with ``smoothed_c``, initialised to its first temperature."""
    points, sensor_window = build_time_series(readings)
    smoothed_df = _smooth_slices(
        sensor_window.sliced(points), sensor_window, half_life_s
    )
    if sensor_window.has_cuts:
        hot_keys_df = _smooth_slices(
            sensor_window.sliced(points, only_cut_keys=True), sensor_window, half_life_s
        )
        joined_df = sensor_window.join_slices(
            smoothed_df, _compute_initial_states(hot_keys_df, half_life_s)
        )
        smoothed_df = joined_df.withColumn(
            "smoothed_c",
            _apply_initial_state(col("start"), _smoothing_state(), half_life_s),
        )
    return smoothed_df.select("sensor_id", "event_time", "temperature_c", "smoothed_c")


def _decay_factor(start: Column | str, end: Column | str, half_life_s: int) -> Column:
    return F.pow(0.5, micros_between(start, end) / (half_life_s * MICROS_PER_SECOND))


def _smooth_slices(
    points: DataFrame, sensor_window: SkewAwareWindow, half_life_s: int
) -> DataFrame:
    """Smooth each slice as an independent time series."""
    window = sensor_window.within_slice()
    temperature = col("temperature_c")
    running_window = rows_through_current(window)
    epoch_window = rows_through_current(sensor_window.within_slice("epoch"))

    decay = coalesce(
        _decay_factor(lag("event_time").over(window), "event_time", half_life_s),
        lit(0.0),
    )
    terms = points.withColumn(
        "epoch", floor_time("event_time", half_life_s * _HALF_LIVES_PER_EPOCH)
    ).withColumn(
        "term",
        (1 - decay) * temperature * _decay_factor("event_time", "epoch", half_life_s),
    )
    sums = terms.withColumn(
        "recent",
        F.sum("term").over(epoch_window)
        * _decay_factor("epoch", "event_time", half_life_s),
    )

    is_epoch_end = lead("epoch").over(window) != col("epoch")
    with_epoch_ends = sums.withColumn(
        "epoch_end", when(is_epoch_end, struct("event_time", "recent"))
    )
    prev_epoch_end = last("epoch_end", ignorenulls=True).over(
        rows_before_current(window)
    )
    state_df = with_epoch_ends.withColumns(
        {
            "older": prev_epoch_end,
            "first_c": first(temperature).over(running_window),
            "low_c": F.min(temperature).over(running_window),
            "high_c": F.max(temperature).over(running_window),
        }
    )
    carryover = coalesce(
        col("older.recent")
        * _decay_factor("older.event_time", "event_time", half_life_s),
        lit(0.0),
    )
    # Clamp to the observed range so that rounding error cannot make a constant series drift.
    return state_df.withColumn(
        "smoothed_c", greatest("low_c", least("high_c", col("recent") + carryover))
    )


def _smoothing_state() -> Column:
    return struct("event_time", "smoothed_c", "first_c")


def _apply_initial_state(initial: Column, state: Column, half_life_s: int) -> Column:
    """Correct a smoothed value so that its slice starts from ``initial`` instead of its own first temperature."""
    correction = (initial["smoothed_c"] - state["first_c"]) * _decay_factor(
        initial["event_time"], state["event_time"], half_life_s
    )
    return state["smoothed_c"] + coalesce(correction, lit(0.0))


def _compute_initial_states(smoothed_df: DataFrame, half_life_s: int) -> DataFrame:
    """For each slice, compute the previous slice's corrected final state by folding one row per preceding slice."""

    def merge_states(acc: Column, state: Column) -> Column:
        return record(
            event_time=state["event_time"],
            smoothed_c=_apply_initial_state(acc, state, half_life_s),
        )

    final_states = smoothed_df.groupBy("sensor_id", SLICE).agg(
        F.max(_smoothing_state()).alias("end")
    )
    prev_states = collect_list("end").over(
        rows_before_current(Window.partitionBy("sensor_id").orderBy(SLICE))
    )
    null_state = lit(None).cast("struct<event_time timestamp, smoothed_c double>")
    return final_states.select(
        "sensor_id",
        SLICE,
        aggregate(prev_states, null_state, merge_states).alias("start"),
    )
