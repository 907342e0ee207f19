"""Streaming query progress metrics, stored in a table for dashboards and alerts."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from dewline.sources.stores import BatchTable
from dewline.streaming.live import batch_counts
from dewline.streaming.runner import StreamRun

_METRICS_SCHEMA = (
    "batch_id bigint, msg_partition int, backlog_records bigint, started_at timestamp, read_until timestamp, "
    "duration_s double, records_per_second double, publish_delay_s double, read bigint, rejected bigint, "
    "expired bigint, duplicates bigint, counted bigint, published bigint, state_rows bigint, "
    "state_rows_released bigint, state_bytes bigint"
)


class ProgressTable:
    """The ``metrics`` table. Each metric is recorded once, so counts can be summed without double counting.

    Each micro-batch has a summary row with a null ``msg_partition``, plus a row per partition whose only metric is the
    remaining ``backlog_records``. ``publish_delay_s`` is the latency from batch availability to commit.
    """

    def __init__(self, run: StreamRun):
        self._run = run
        self._table = BatchTable(run.spark, run.path("metrics"), _METRICS_SCHEMA)

    def record(self, progress: StreamingQueryProgress) -> None:
        """Append the metrics for one micro-batch. Pass this to ``aggregate_live`` as ``on_progress``."""
        counts = batch_counts(progress)
        started_at = datetime.fromisoformat(progress.timestamp)
        duration_s = progress.durationMs["triggerExecution"] / 1000
        summary_row = {
            "read_until": progress.observedMetrics["input"]["last_arrival_us"],
            "duration_s": duration_s,
            "records_per_second": counts["read"] / duration_s,
            "publish_delay_s": max(0.0, started_at.timestamp() - self._run.released_at)
            + duration_s,
            **counts,
            "state_rows": sum(state.numRowsTotal for state in progress.stateOperators),
            "state_rows_released": sum(
                state.numRowsRemoved for state in progress.stateOperators
            ),
            "state_bytes": sum(
                state.memoryUsedBytes for state in progress.stateOperators
            ),
        }
        backlog_rows = [
            {"msg_partition": partition, "backlog_records": lag}
            for partition, lag in self._run.backlog(progress).items()
        ]
        rows = [
            {"batch_id": progress.batchId, "started_at": started_at, **row}
            for row in (summary_row, *backlog_rows)
        ]
        arrow_table = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(_METRICS_SCHEMA))
        )
        self._table.append(
            self._run.spark.createDataFrame(arrow_table).coalesce(1), progress.batchId
        )

    def read(self) -> DataFrame:
        return self._table.read()
