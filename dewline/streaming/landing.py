"""Streaming ingestion into append-only landing tables for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from dewline.operators.changelog import PANE_COLUMNS, decode_panes
from dewline.operators.contract import (
    EVENT_COLUMNS,
    get_rejected_records,
    parse_valid_events,
)
from dewline.operators.windows import DEFAULT_POLICY, WindowPolicy
from dewline.schemas import LOG_ORDER, POSITION_COLUMNS
from dewline.sources.stores import BatchTable
from dewline.streaming.runner import StreamRun
from dewline.streaming.state import deduplicate_event_stream

_DISTINCT_EVENT_SCHEMA = (
    "sensor_id string, window_start timestamp, event_id string, msg_partition int, msg_offset bigint, "
    "event_time timestamp, temperature_c double, humidity_pct double"
)


def land_records(run: StreamRun) -> tuple[DataFrame, DataFrame]:
    """Write each record exactly once, to ``events`` (partitioned by UTC date) or ``rejects``; return both tables."""
    records = run.rows_in_any_order("events")
    valid_events = parse_valid_events(records).select(
        *POSITION_COLUMNS, "appended_at", *EVENT_COLUMNS
    )
    read_events = run.append_to_table(
        "events",
        valid_events.withColumn("event_date", to_date("event_time")),
        ["event_date"],
    )
    read_rejects = run.append_to_table("rejects", get_rejected_records(records))
    run.execute()
    return read_events(), read_rejects()


def land_distinct_events(
    run: StreamRun, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Deduplicate valid, unexpired events, keeping the first arrival, and append them to ``distinct_events``."""
    table = BatchTable(run.spark, run.path("distinct_events"), _DISTINCT_EVENT_SCHEMA)
    events = policy.assign(
        parse_valid_events(run.rows_in_order("distinct_events", holds_rows=True))
    )
    run.for_each_batch(
        "distinct_events", deduplicate_event_stream(events, policy), table.append
    )
    run.execute()
    return table.read()


def land_panes(run: StreamRun) -> DataFrame:
    """Consume the result changelog and append each decoded record to ``panes``."""
    read_panes = run.append_to_table(
        "panes",
        decode_panes(run.rows_in_any_order("panes", LOG_ORDER)).select(*PANE_COLUMNS),
    )
    run.execute()
    return read_panes()
