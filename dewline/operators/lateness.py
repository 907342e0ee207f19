"""Analysis of late-arriving events, allowed lateness trade-offs and sensor clock skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    shiftright,
    when,
)

from dewline.functions.columns import record, total
from dewline.functions.times import (
    MICROS_PER_SECOND,
    MINUTE_S,
    floor_time,
    micros_between,
)
from dewline.operators.dedup import EVENT_KEY
from dewline.operators.sequences import (
    SkewAwareWindow,
    max_before,
    count_all,
    count_before,
    sum_before,
)
from dewline.operators.windows import DEFAULT_POLICY, WINDOW_KEY, WindowPolicy
from dewline.schemas import ARRIVAL_ORDER, POSITION_COLUMNS
from dewline.sources.storage import materialize

ALLOWED_LATENESS_CANDIDATES_S = (0, 15, 30, 60, 120, 300, 900)


def classify_arrivals(
    events: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Classify each valid record's lateness by broker time and by the maximum event time of earlier arrivals.

    The maximum is computed both across the fleet, like a streaming watermark, and per sensor.
    """
    arrivals = materialize(events.select(*ARRIVAL_ORDER, "sensor_id", "event_time"))
    row_count = arrivals.count()
    max_event_time = max_before("event_time")
    with_clocks = SkewAwareWindow(arrivals, [], ARRIVAL_ORDER, row_count).scan(
        arrivals, fleet_clock=max_event_time
    )
    with_clocks = SkewAwareWindow(
        arrivals, ["sensor_id"], ARRIVAL_ORDER, row_count
    ).scan(with_clocks, arrivals, sensor_clock=max_event_time)
    return policy.assign(with_clocks).select(
        *POSITION_COLUMNS,
        "sensor_id",
        policy.end().alias("window_end"),
        policy.lateness_class("appended_at").alias("by_log_clock"),
        policy.lateness_class("fleet_clock").alias("by_fleet_clock"),
        policy.lateness_class("sensor_clock").alias("by_sensor_clock"),
    )


def compute_lateness_losses(
    events: DataFrame,
    thresholds_s: Sequence[int] = ALLOWED_LATENESS_CANDIDATES_S,
    policy: WindowPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Count the dropped events and the affected windows and sensors for each allowed lateness threshold.

    Each threshold stays a column until the final unpivot, so the data is read and shuffled once for all of them.
    """
    loss_columns = {
        threshold_s: f"lost_{i}" for i, threshold_s in enumerate(thresholds_s)
    }
    first_arrivals = (
        policy.assign(events)
        .groupBy(*EVENT_KEY)
        .agg(F.min("appended_at").alias("arrived"))
    )
    lateness_us = micros_between(policy.end(), "arrived")
    per_window = first_arrivals.groupBy(*WINDOW_KEY).agg(
        count("*").alias("events"),
        *[
            count_if(lateness_us >= threshold_s * MICROS_PER_SECOND).alias(name)
            for threshold_s, name in loss_columns.items()
        ],
    )
    per_sensor = per_window.groupBy("sensor_id").agg(
        F.sum("events").alias("events"),
        *[
            record(
                events=F.sum(name),
                damaged=count_if(col(name) > 0),
                empty=count_if(col(name) == col("events")),
            ).alias(name)
            for name in loss_columns.values()
        ],
    )
    outcomes = [
        record(
            allowance_s=lit(threshold_s),
            kept_events=total(col("events") - col(f"{name}.events")),
            lost_events=total(f"{name}.events"),
            damaged_windows=total(f"{name}.damaged"),
            empty_windows=total(f"{name}.empty"),
            affected_sensors=count_if(col(f"{name}.events") > 0),
        )
        for threshold_s, name in loss_columns.items()
    ]
    return per_sensor.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))


def compute_state_sizes(
    events: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count the windows and event ids in streaming state at the end of each minute in which the state changes."""
    unexpired = policy.assign(events).filter(~policy.expired())
    first_arrivals = unexpired.groupBy(*EVENT_KEY).agg(
        floor_time(F.min("appended_at"), MINUTE_S).alias("minute")
    )
    new_id_counts = first_arrivals.groupBy(*WINDOW_KEY, "minute").agg(
        count("*").alias("ids")
    )
    # A window's state is created in the minute its first event arrives.
    opens_window = (
        col("minute") == F.min("minute").over(Window.partitionBy(*WINDOW_KEY))
    ).cast("bigint")
    deltas = array(
        record(minute=col("minute"), windows=col("opens"), ids=col("ids")),
        record(
            minute=floor_time(policy.expiry(), MINUTE_S),
            windows=-col("opens"),
            ids=-col("ids"),
        ),
    )
    deltas_by_minute = (
        new_id_counts.withColumn("opens", opens_window)
        .select(inline(deltas))
        .groupBy("minute")
    )
    net_deltas = materialize(
        deltas_by_minute.agg(
            F.sum("windows").alias("windows"), F.sum("ids").alias("ids")
        )
    )
    window = SkewAwareWindow(net_deltas, [], ["minute"])
    running_totals = window.scan(
        net_deltas, had_windows=sum_before("windows"), had_ids=sum_before("ids")
    )
    return running_totals.select(
        "minute",
        (col("had_windows") + col("windows")).alias("open_windows"),
        (col("had_ids") + col("ids")).alias("remembered_ids"),
    )


def compute_clock_offsets(events: DataFrame, tolerance_s: float = 5.0) -> DataFrame:
    """Compute each sensor's exact minimum, lower median and maximum emit-to-append lag from distinct events."""
    lags = materialize(
        events.select(
            "sensor_id",
            micros_between("emitted_at", "appended_at").alias("lag"),
            *POSITION_COLUMNS,
        )
    )
    ranked = SkewAwareWindow(lags, ["sensor_id"], ["lag", *POSITION_COLUMNS]).scan(
        lags, before=count_before(), total=count_all()
    )
    is_median = col("before") == shiftright(col("total") - 1, 1)
    median_lag_s = col("median_lag_us") / MICROS_PER_SECOND
    clock_state = (
        when(median_lag_s > tolerance_s, "slow")
        .when(median_lag_s < -tolerance_s, "fast")
        .otherwise("ok")
    )
    return (
        ranked.groupBy("sensor_id")
        .agg(
            count("*").alias("event_count"),
            F.min("lag").alias("min_lag_us"),
            F.max(when(is_median, col("lag"))).alias("median_lag_us"),
            F.max("lag").alias("max_lag_us"),
        )
        .withColumn("clock_state", clock_state)
    )
