"""Per-sensor temperature time series analyses. All take raw logger readings and split hot keys to handle skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    to_date,
    try_divide,
    unix_micros,
    when,
)

from dewline.functions.columns import record, sum_if
from dewline.functions.numbers import split_thousandths
from dewline.functions.times import (
    DAY_S,
    HOUR_S,
    MICROS_PER_SECOND,
    MINUTE_S,
    add_seconds,
    floor_time,
    micros_between,
)
from dewline.operators.readings import (
    HEAT_LIMIT_C,
    is_plausible_temperature,
    usable_readings,
)
from dewline.operators.sequences import (
    SkewAwareWindow,
    next_value,
    previous_value,
    sum_before,
)
from dewline.sources.storage import materialize

_READING_ORDER = ("event_time", "reading_id")
_MIN_STUCK_READINGS = 6


def build_time_series(readings: DataFrame) -> tuple[DataFrame, SkewAwareWindow]:
    """Return the mean of the valid readings per sensor and timestamp, and a window that orders those points."""
    grouped = usable_readings(readings).groupBy("sensor_id", "event_time")
    return grouped.agg(avg("temperature_c").alias("temperature_c")), _sensor_window(
        readings, "event_time"
    )


def _sensor_window(readings: DataFrame, *order_by: str) -> SkewAwareWindow:
    return SkewAwareWindow(
        readings.filter(isnotnull("sensor_id") & isnotnull("event_time")),
        ["sensor_id"],
        order_by,
    )


def _run_duration_micros() -> Column:
    return micros_between("first.event_time", "last.event_time")


def _run_columns() -> list[Column]:
    return [
        col("first.reading_id").alias("first_reading_id"),
        col("sensor_id"),
        col("first.event_time").alias("started_at"),
        col("last.event_time").alias("ended_at"),
        col("readings"),
    ]


def heat_episodes(
    readings: DataFrame,
    limit_c: float = HEAT_LIMIT_C,
    max_gap_s: int = 30 * MINUTE_S,
    min_duration_s: int = 10 * MINUTE_S,
) -> DataFrame:
    """Find runs of readings above ``limit_c`` lasting at least ``min_duration_s``, with no gap over ``max_gap_s``."""

    def continues_episode(prev: Column, curr: Column) -> Column:
        within_max_gap = (
            micros_between(prev["event_time"], curr["event_time"])
            <= max_gap_s * MICROS_PER_SECOND
        )
        return (
            least(prev["temperature_c"], curr["temperature_c"]) > limit_c
        ) & within_max_gap

    temperature = col("temperature_c")
    episodes = _sensor_window(readings, *_READING_ORDER).runs(
        usable_readings(readings),
        continues=continues_episode,
        keep=(col("peak_c") > limit_c)
        & (_run_duration_micros() >= min_duration_s * MICROS_PER_SECOND),
        totals={
            "readings": (F.sum, lit(1)),
            "peak_c": (F.max, temperature),
            "sum_c": (F.sum, temperature),
        },
    )
    return episodes.select(
        *_run_columns(), "peak_c", (col("sum_c") / col("readings")).alias("mean_c")
    )


def find_stuck_runs(
    readings: DataFrame,
    min_readings: int = _MIN_STUCK_READINGS,
    min_duration_s: int = HOUR_S,
) -> DataFrame:
    """Find long runs of identical temperatures, which indicate a stuck sensor. Time gaps do not end a run."""
    return _find_constant_runs(readings, min_readings, min_duration_s).select(
        *_run_columns(), "first.temperature_c"
    )


def _find_constant_runs(
    readings: DataFrame, min_readings: int, min_duration_s: int
) -> DataFrame:
    return _sensor_window(readings, *_READING_ORDER).runs(
        usable_readings(readings),
        continues=lambda prev, curr: prev["temperature_c"] == curr["temperature_c"],
        keep=(col("readings") >= min_readings)
        & (_run_duration_micros() >= min_duration_s * MICROS_PER_SECOND),
        totals={"readings": (F.sum, lit(1))},
    )


def label_reading_quality(deduped_df: DataFrame) -> DataFrame:
    """Add ``quality`` with the first matching label: incomplete, impossible, stuck, spike or good.

    ``deduped_df`` must contain deduplicated readings and is read multiple times.
    """
    is_complete = (
        isnotnull("sensor_id") & isnotnull("event_time") & isnotnull("temperature_c")
    )
    is_valid = is_complete & is_plausible_temperature()
    stuck_runs = _find_constant_runs(deduped_df, _MIN_STUCK_READINGS, HOUR_S)
    run_ends = stuck_runs.select(
        "first.reading_id",
        struct("last.event_time", "last.reading_id").alias("run_end"),
    )
    spikes = detect_spikes(deduped_df).select("reading_id", lit(True).alias("is_spike"))
    flags_df = materialize(run_ends.join(spikes, "reading_id", "full"))

    # Attach each run's end to its first reading, then forward-fill it.
    flagged_df = deduped_df.filter(is_valid).join(flags_df, "reading_id", "left")
    filled_df = _sensor_window(deduped_df, *_READING_ORDER).scan(
        flagged_df, earlier_end=previous_value("run_end")
    )
    is_stuck = struct(*_READING_ORDER) <= coalesce("run_end", "earlier_end")
    quality = when(is_stuck, "stuck").when(col("is_spike"), "spike").otherwise("good")
    invalid_df = deduped_df.filter(~is_valid).withColumn(
        "quality", when(is_complete, "impossible").otherwise("incomplete")
    )
    return filled_df.select(*deduped_df.columns, quality.alias("quality")).union(
        invalid_df
    )


def find_room_stays(readings: DataFrame) -> DataFrame:
    """Find each continuous period a sensor spent in one room.

    Readings without a room are skipped, and measurement values are ignored.
    """
    columns = ["sensor_id", *_READING_ORDER, "location_name"]
    stays = _sensor_window(readings, *_READING_ORDER).runs(
        readings.select(*columns).dropna().distinct(),
        continues=lambda prev, curr: prev["location_name"] == curr["location_name"],
        keep=lit(True),
        totals={"readings": (F.sum, lit(1))},
    )
    return stays.select(*_run_columns(), "first.location_name")


def detect_spikes(
    readings: DataFrame,
    lookback_s: int = 3 * HOUR_S,
    min_baseline: int = 5,
    threshold: float = 5.0,
    noise_variance: float = 0.05,
) -> DataFrame:
    """Return readings whose absolute z-score against the sensor's preceding ``lookback_s`` exceeds ``threshold``.

    A sliding window frame would recompute the baseline for every reading, which is quadratic for a busy sensor.
    Instead, each reading expands to three timeline events: one to score it, one to add it to the baseline and
    one to remove it. Running sums over these events then give every baseline in a single pass.
    """
    timeline_events = array(
        record(at=col("event_time"), weight=lit(0)),
        record(at=col("event_time"), weight=lit(1)),
        record(at=add_seconds("event_time", lookback_s), weight=lit(-1)),
    )
    weight = col("weight")
    temperature = col("temperature_c")
    baseline_count = col("baseline_readings")

    def build_timeline(df: DataFrame) -> DataFrame:
        # At equal timestamps, readings are scored before the baseline is updated.
        return df.select("*", inline(timeline_events)).withColumns(
            {"event_time": col("at"), "changes": weight != 0}
        )

    # Plain doubles would accumulate rounding error each time a reading is added and removed.
    sums = {"baseline_readings": sum_before(weight)}
    for name, value in (("sum", temperature), ("squares", temperature * temperature)):
        thousandths, remainder = split_thousandths(value)
        sums |= {
            f"{name}_exact": sum_before(weight * thousandths),
            f"{name}_rest": sum_before(weight * remainder),
        }
    window = _sensor_window(
        build_timeline(readings), "event_time", "changes", "reading_id"
    )
    baselines = window.scan(build_timeline(usable_readings(readings)), **sums).filter(
        (weight == 0) & (baseline_count >= min_baseline)
    )

    def baseline_mean(name: str) -> Column:
        return try_divide(
            col(f"{name}_exact") / 1000 + col(f"{name}_rest"), baseline_count
        )

    mean = baseline_mean("sum")
    variance = greatest(baseline_mean("squares") - mean * mean, lit(0.0))
    z_score = (temperature - mean) / sqrt(variance + noise_variance)
    return baselines.select(
        "reading_id",
        "sensor_id",
        "event_time",
        temperature,
        baseline_count,
        mean.alias("baseline_mean_c"),
        z_score.alias("score"),
    ).filter(F.abs("score") > threshold)


def resample(
    readings: DataFrame, step_s: int = 15 * MINUTE_S, max_gap_s: int = 2 * HOUR_S
) -> DataFrame:
    """Resample temperatures to a regular grid, interpolating linearly between points at most ``max_gap_s`` apart."""
    points, window = build_time_series(readings)
    paired_df = window.scan(
        points, before=previous_value(struct("event_time", "temperature_c"))
    )
    step = step_s * MICROS_PER_SECOND
    start = unix_micros("before.event_time")
    end = unix_micros("event_time")
    # Each point emits the grid times since the previous point. After a long gap, it covers only its own timestamp.
    since = when(end - start <= max_gap_s * MICROS_PER_SECOND, start).otherwise(end - 1)
    grid_start = since - pmod(since, lit(step)) + step
    grid_end = end - pmod(end, lit(step))
    grid = paired_df.filter(grid_start <= grid_end).withColumn(
        "at", explode(sequence(grid_start, grid_end, lit(step)))
    )

    is_interpolated = col("at") < end
    prev_c = col("before.temperature_c")
    curr_c = col("temperature_c")
    interpolated_c = prev_c + (curr_c - prev_c) * ((col("at") - start) / (end - start))
    return grid.select(
        "sensor_id",
        timestamp_micros("at").alias("grid_time"),
        when(is_interpolated, interpolated_c).otherwise(curr_c).alias("temperature_c"),
        is_interpolated.alias("interpolated"),
    )


def compute_time_weighted_daily_means(
    readings: DataFrame, max_hold_s: int = 30 * MINUTE_S, limit_c: float = HEAT_LIMIT_C
) -> DataFrame:
    """Compute daily means, weighting each reading by the time until the next one, capped at ``max_hold_s``."""
    paired_df = _sensor_window(readings, *_READING_ORDER).scan(
        usable_readings(readings), next_time=next_value("event_time")
    )
    intervals = paired_df.withColumn(
        "until", least("next_time", add_seconds("event_time", max_hold_s))
    )
    days = sequence(
        unix_micros(floor_time("event_time", DAY_S)),
        unix_micros("until") - 1,
        lit(DAY_S * MICROS_PER_SECOND),
    )
    daily_intervals = intervals.filter(col("until") > col("event_time")).withColumn(
        "midnight", explode(days)
    )

    day_start = timestamp_micros("midnight")
    temperature = col("temperature_c")
    duration = micros_between(
        greatest("event_time", day_start), least("until", add_seconds(day_start, DAY_S))
    )
    return daily_intervals.groupBy(
        "sensor_id", to_date(day_start).alias("utc_date")
    ).agg(
        (F.sum(duration) / MICROS_PER_SECOND).alias("covered_s"),
        (F.sum(duration * temperature) / F.sum(duration)).alias("mean_temperature_c"),
        (sum_if(temperature > limit_c, duration) / MICROS_PER_SECOND).alias(
            "above_limit_s"
        ),
    )
