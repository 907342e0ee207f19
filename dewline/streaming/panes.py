"""Streaming aggregation variants whose results depend on the exact arrival order within a micro-batch.

Spark's built-in stateful operators ignore that order, and a custom one would process each sensor in a single
task. These jobs instead persist the events of open windows in a state table, union them with each
micro-batch, and apply the batch operators, which split skewed keys across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from dewline.functions.columns import union_by_name
from dewline.operators.changelog import with_changelog_key
from dewline.operators.contract import parse_valid_events
from dewline.operators.dedup import EVENT_KEY, deduplicate_events
from dewline.operators.sequences import SkewAwareWindow, next_value, max_before
from dewline.operators.statistics import (
    event_totals,
    merge_totals,
    running_totals,
    to_aggregates,
)
from dewline.operators.windows import DEFAULT_POLICY, WindowPolicy
from dewline.schemas import AGGREGATE_SCHEMA, ARRIVAL_ORDER, MEASURE_COLUMNS
from dewline.sources.storage import cached
from dewline.sources.stores import BatchTable, CrossBatchState
from dewline.sources.topics import Topic
from dewline.streaming.runner import StreamRun

OPEN_EVENT_SCHEMA = (
    "event_id string, sensor_id string, window_start timestamp, appended_at timestamp, msg_partition int, "
    "msg_offset bigint, temperature_c double, humidity_pct double"
)


def parse_new_events(
    records: DataFrame, policy: WindowPolicy, *extra_columns: str
) -> DataFrame:
    """Parse valid records into the ``OPEN_EVENT_SCHEMA`` columns plus ``extra_columns``, flagged as ``is_new``."""
    events = policy.assign(parse_valid_events(records))
    return events.select(
        *EVENT_KEY,
        *ARRIVAL_ORDER,
        *MEASURE_COLUMNS,
        *extra_columns,
        lit(True).alias("is_new"),
    )


def publish_event_panes(
    run: StreamRun,
    changelog: Topic | None = None,
    policy: WindowPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish a cumulative pane after each aggregated event, and another when each window ends.

    Return the ``panes`` table, which also records each pane's timing: ``early``, ``on_time`` or ``late``.
    """
    topic = run.changelog(changelog)
    panes_table = BatchTable(
        run.spark,
        run.path("panes"),
        f"timing string, changelog_key string, {AGGREGATE_SCHEMA}",
    )
    event_state = CrossBatchState(
        run.spark, run.path("open_events"), f"{OPEN_EVENT_SCHEMA}, window_ended boolean"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as new_events:
            max_arrival_time = timestamp_micros(
                lit(new_events.agg(F.max(unix_micros("appended_at"))).first()[0])
            )
            combined_events = union_by_name(
                new_events.filter(~policy.expired()), event_state.load(batch_id)
            )
            with cached(deduplicate_events(combined_events)) as distinct_events:
                panes_table.append(
                    _build_triggered_panes(distinct_events, max_arrival_time, policy),
                    batch_id,
                )
                window_ended = col("window_ended") | (policy.end() <= max_arrival_time)
                event_state.save(
                    distinct_events.filter(
                        ~policy.expired(max_arrival_time)
                    ).withColumn("window_ended", window_ended),
                    batch_id,
                )
        run.publish_panes(
            topic,
            panes_table.read_batches([batch_id]),
            batch_id,
            order_by=["count", "timing"],
        )

    run.for_each_batch(
        "event_panes",
        parse_new_events(run.rows_in_order("event_panes"), policy),
        process_batch,
    )
    run.execute()
    return panes_table.read()


def _build_triggered_panes(
    distinct_events: DataFrame, max_arrival_time: Column, policy: WindowPolicy
) -> DataFrame:
    """Build a pane per new event, plus an on-time pane from the last early event of each window that just ended."""
    totals = running_totals(distinct_events, next_arrival=next_value("appended_at"))
    is_early = col("appended_at") < policy.end()
    window_end = policy.end()
    just_ended = (window_end <= max_arrival_time) & ~col("window_ended").eqNullSafe(
        True
    )
    timings = array(
        when(col("is_new"), when(is_early, "early").otherwise("late")),
        when(
            is_early
            & (coalesce("next_arrival", window_end) >= window_end)
            & just_ended,
            "on_time",
        ),
    )
    panes = totals.withColumn("timing", explode(timings)).filter(isnotnull("timing"))
    return with_changelog_key(to_aggregates(panes, policy, keep=["timing"]))


def aggregate_by_sensor_clock(
    run: StreamRun,
    changelog: Topic | None = None,
    policy: WindowPolicy = DEFAULT_POLICY,
) -> Topic:
    """Publish window statistics, measuring lateness against a per-sensor watermark (its maximum event time so far).

    This avoids dropping events from a sensor that has a slow clock or sends its backlog in order after an outage.
    """
    topic = run.changelog(changelog)
    event_state = CrossBatchState(run.spark, run.path("open_events"), OPEN_EVENT_SCHEMA)
    watermark_state = CrossBatchState(
        run.spark, run.path("sensor_clocks"), "sensor_id string, clock timestamp"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as new_events:
            previous_watermarks = watermark_state.load(batch_id)
            event_times = previous_watermarks.unionByName(
                new_events.select("sensor_id", col("event_time").alias("clock"))
            )
            watermark_state.save(
                event_times.groupBy("sensor_id").agg(F.max("clock").alias("clock")),
                batch_id,
            )

            with_prior_max = SkewAwareWindow(
                new_events, ["sensor_id"], ARRIVAL_ORDER
            ).scan(new_events, newest=max_before("event_time"))
            unexpired_events = with_prior_max.join(
                previous_watermarks, "sensor_id", "left"
            ).filter(~policy.expired(greatest("clock", "newest")))
            combined_events = union_by_name(
                unexpired_events.drop("clock", "newest", "event_time"),
                event_state.load(batch_id),
            )

            with cached(deduplicate_events(combined_events)) as distinct_events:
                totals = merge_totals(
                    event_totals(distinct_events), F.max("is_new").alias("changed")
                )
                run.publish_panes(
                    topic, to_aggregates(totals.filter("changed"), policy), batch_id
                )
                with_watermark = distinct_events.join(
                    watermark_state.load(batch_id + 1), "sensor_id"
                )
                event_state.save(
                    with_watermark.filter(~policy.expired("clock")), batch_id
                )

    events = parse_new_events(
        run.rows_in_order("sensor_clock_stats"), policy, "event_time"
    )
    run.for_each_batch("sensor_clock_stats", events, process_batch)
    run.execute()
    return topic
