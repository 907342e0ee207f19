"""Incremental window statistics, updated by scheduled runs that process only new records."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    lit,
    struct,
    timestamp_micros,
    to_date,
    unix_micros,
)

from dewline.functions.columns import any_of, union_by_name
from dewline.operators.contract import (
    REJECT_SCHEMA,
    filter_valid,
    persist_checked_records,
    filter_rejected,
)
from dewline.operators.dedup import EVENT_KEY, deduplicate_events
from dewline.operators.selection import last_per_key
from dewline.operators.statistics import (
    TOTAL_COLUMNS,
    TOTALS,
    event_totals,
    merge_totals,
    to_aggregates,
)
from dewline.operators.windows import DEFAULT_POLICY, WindowPolicy
from dewline.schemas import AGGREGATE_SCHEMA, AGGREGATE_FIELDS, ARRIVAL_ORDER
from dewline.sources.stores import BatchTable, KeyedTable, build_pruning_filter

_POSITION_SCHEMA = "appended_at timestamp, msg_partition int, msg_offset bigint"
_SEEN_EVENT_SCHEMA = (
    "event_id string, sensor_id string, window_start timestamp, temperature_c double, humidity_pct double, "
    "window_date date"
)
_STORED_WINDOW_SCHEMA = f"{AGGREGATE_SCHEMA}, totals struct<window_start timestamp, {TOTALS}>, window_date date"


class IncrementalStats:
    """Incremental window aggregation, with state tables shared across runs under one directory.

    State never expires: a late event updates its original window, and duplicates of events from any earlier run are
    ignored. A run commits by saving its offsets as the last step. If it fails before that, the next run reuses
    its batch ID and overwrites the partial output. Only one run may be active at a time.
    """

    def __init__(
        self, spark: SparkSession, output: str, policy: WindowPolicy = DEFAULT_POLICY
    ):
        self._policy = policy
        self._positions = BatchTable(spark, f"{output}/positions", _POSITION_SCHEMA)
        self._rejects = BatchTable(spark, f"{output}/rejects", REJECT_SCHEMA)
        self._seen = BatchTable(
            spark, f"{output}/seen_events", _SEEN_EVENT_SCHEMA, ["window_date"]
        )
        self._windows = KeyedTable(
            spark,
            f"{output}/window_stats",
            _STORED_WINDOW_SCHEMA,
            ["sensor_id", "window_start"],
            ["window_date"],
        )

    def run(self, records: DataFrame) -> None:
        """Process the archive records after each partition's committed offset."""
        batch_id = self._finished_runs()
        committed_offsets = self._positions.read_batches(
            [batch_id - 1] if batch_id else []
        ).drop("batch")
        with persist_checked_records(
            _filter_after_offsets(records, committed_offsets) if batch_id else records
        ) as checked_df:
            self._rejects.append(filter_rejected(checked_df), batch_id)
            events = self._policy.assign(filter_valid(checked_df)).withColumn(
                "window_date", to_date("window_start")
            )
            # Prune reads of stored IDs and totals to the windows that have events in this batch.
            window_filter = (
                build_pruning_filter(events, "window_date")
                & build_pruning_filter(events, "window_start")
                if batch_id
                else lit(False)
            )
            seen_events = self._seen.read(before=batch_id).filter(window_filter)
            self._seen.append(
                deduplicate_events(events).join(
                    seen_events, list(EVENT_KEY), "left_anti"
                ),
                batch_id,
            )
            self._windows.upsert(
                self._revised_windows(batch_id, window_filter), batch_id
            )
            processed_offsets = committed_offsets.unionByName(
                checked_df.select(*ARRIVAL_ORDER)
            )
            self._positions.append(
                last_per_key(processed_offsets, ["msg_partition"], ARRIVAL_ORDER),
                batch_id,
            )

    def results(self) -> DataFrame:
        """Return the statistics as of the last committed run."""
        return self._windows.read(before=self._finished_runs()).select(
            *AGGREGATE_FIELDS
        )

    def rejects(self) -> DataFrame:
        """Return the rejected records from all committed runs."""
        return self._rejects.read(before=self._finished_runs())

    def _finished_runs(self) -> int:
        return max(self._positions.batch_ids(), default=-1) + 1

    def _revised_windows(self, batch_id: int, window_filter: Column) -> DataFrame:
        new_totals = event_totals(self._seen.read_batches([batch_id])).withColumn(
            "revised", lit(True)
        )
        stored_totals = self._windows.read(where=window_filter, before=batch_id).select(
            "sensor_id", "totals.*"
        )
        merged_totals = merge_totals(
            union_by_name(new_totals, stored_totals), F.max("revised").alias("revised")
        )
        state_columns = {
            "totals": struct("window_start", *TOTAL_COLUMNS),
            "window_date": to_date("window_start"),
        }
        return to_aggregates(
            merged_totals.filter("revised").withColumns(state_columns),
            self._policy,
            keep=list(state_columns),
        )


def _filter_after_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the records after each partition's offset. ``offsets`` has one row per topic partition."""
    partition = col("msg_partition")
    append_times = dict(
        offsets.select("msg_partition", unix_micros("appended_at")).collect()
    )
    if not append_times:
        return records
    # These predicates push down to skip old row groups even when a partition is idle; the join applies the exact cutoff.
    time_filters = [
        (partition == partition_id)
        & (col("appended_at") >= timestamp_micros(lit(micros)))
        for partition_id, micros in append_times.items()
    ]
    partition_ids = sorted(append_times)
    gap_filters = [
        partition.between(lower + 1, upper - 1)
        for lower, upper in pairwise(partition_ids)
        if upper > lower + 1
    ]
    pushdown_filter = any_of(
        [
            *time_filters,
            *gap_filters,
            partition < partition_ids[0],
            partition > partition_ids[-1],
        ]
    )
    broadcast_offsets = broadcast(
        offsets.select("msg_partition", struct(*ARRIVAL_ORDER).alias("reached"))
    )
    joined_df = records.filter(pushdown_filter).join(
        broadcast_offsets, "msg_partition", "left"
    )
    return joined_df.filter(
        isnull("reached") | (struct(*ARRIVAL_ORDER) > col("reached"))
    ).drop("reached")
