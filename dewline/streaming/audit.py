"""Streaming aggregation with an audit table of every valid event it drops.

Spark's built-in deduplication does not expose the rows it drops, so this variant persists the events of open windows
in a state table and deduplicates each micro-batch against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from dewline.functions.columns import union_by_name
from dewline.operators.contract import get_rejected_records
from dewline.operators.dedup import deduplicate_events
from dewline.operators.statistics import event_totals, merge_totals, to_aggregates
from dewline.operators.windows import DEFAULT_POLICY, WindowPolicy
from dewline.schemas import POSITION_COLUMNS
from dewline.sources.storage import cached
from dewline.sources.stores import BatchTable, CrossBatchState
from dewline.sources.topics import Topic
from dewline.streaming.panes import OPEN_EVENT_SCHEMA, parse_new_events
from dewline.streaming.runner import StreamRun
from dewline.streaming.state import get_max_reader_lag, fail_on_data_loss

_DROPPED_RECORD_SCHEMA = (
    "msg_partition int, msg_offset bigint, reason string, sensor_id string, window_start timestamp, event_id string, "
    "event_time timestamp, temperature_c double, humidity_pct double"
)


def aggregate_and_list_dropped(
    run: StreamRun,
    changelog: Topic | None = None,
    policy: WindowPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the same aggregates as ``aggregate_live`` and append valid records excluded from them to ``dropped``.

    ``reason`` is ``expired`` for any record past its window's allowed lateness (even a duplicate), else ``duplicate``.
    """
    topic = run.changelog(changelog)
    records = run.rows_in_order("dropped")
    dropped_table = BatchTable(run.spark, run.path("dropped"), _DROPPED_RECORD_SCHEMA)
    event_state = CrossBatchState(run.spark, run.path("open_events"), OPEN_EVENT_SCHEMA)
    watermark_state = CrossBatchState(
        run.spark, run.path("released_until"), "clock timestamp"
    )

    def load_watermark(batch_id: int) -> Column:
        (watermark_us,) = (
            watermark_state.load(batch_id).agg(F.max(unix_micros("clock"))).first()
        )
        return timestamp_micros(lit(watermark_us).cast("bigint"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as new_events:
            unexpired_events, previous_watermark = new_events.filter(
                ~policy.expired()
            ), load_watermark(batch_id)
            fail_on_data_loss(
                run.spark,
                unexpired_events.filter(policy.expired(previous_watermark)).count(),
            )
            batch_watermark = F.max("appended_at") - expr(
                f"INTERVAL {get_max_reader_lag(run.spark)}"
            )
            watermark_state.save(
                new_events.agg(
                    greatest(batch_watermark, previous_watermark).alias("clock")
                ),
                batch_id,
            )

            unexpired_events = unexpired_events.filter(
                ~policy.expired(previous_watermark)
            )
            with cached(
                deduplicate_events(
                    union_by_name(
                        unexpired_events.drop("event_time"), event_state.load(batch_id)
                    )
                )
            ) as distinct_events:
                duplicates = unexpired_events.join(
                    distinct_events.select(*POSITION_COLUMNS),
                    list(POSITION_COLUMNS),
                    "left_anti",
                )
                reason = when(policy.expired(), "expired").otherwise("duplicate")
                dropped_table.append(
                    union_by_name(
                        duplicates, new_events.filter(policy.expired())
                    ).withColumn("reason", reason),
                    batch_id,
                )
                totals = merge_totals(
                    event_totals(distinct_events), F.max("is_new").alias("changed")
                )
                run.publish_panes(
                    topic, to_aggregates(totals.filter("changed"), policy), batch_id
                )
                event_state.save(
                    distinct_events.filter(
                        ~policy.expired(load_watermark(batch_id + 1))
                    ),
                    batch_id,
                )

    run.for_each_batch(
        "dropped", parse_new_events(records, policy, "event_time"), process_batch
    )
    run.append_to_table("rejects", get_rejected_records(records))
    run.execute()
    return dropped_table.read()
