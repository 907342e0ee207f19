"""Archive old windows and delete them from the changelog, where compaction alone would retain them indefinitely."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, lit

from dewline.functions.times import parse_window_bound
from dewline.operators.changelog import (
    KEYED_AGGREGATE_COLUMNS,
    decode_panes,
    is_deletion,
    get_latest_changes,
)
from dewline.operators.selection import last_per_key
from dewline.schemas import AGGREGATE_SCHEMA, LOG_ORDER, POSITION_COLUMNS
from dewline.sources.storage import staged
from dewline.sources.stores import BatchTable
from dewline.sources.topics import Batch, Encoding, Topic

_ARCHIVE_SCHEMA = (
    f"changelog_key string, {AGGREGATE_SCHEMA}, msg_partition int, msg_offset bigint"
)


class WindowArchive:
    """An append-only table of archived results, each with the partition and offset of its source record."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = BatchTable(spark, path, _ARCHIVE_SCHEMA)

    def retire(self, changelog: Topic, cutoff: datetime) -> None:
        """Archive the latest results of windows ending at or before ``cutoff``, then publish tombstones for their keys.

        Results without a valid ``window_end`` fall back to their append time. A run that fails between the two steps
        is safe to retry: it selects the same expired results and archives only the missing ones. No other job may
        publish to the changelog concurrently.
        """
        latest_df = get_latest_changes(
            decode_panes(changelog.read(self._spark)), "appended_at"
        ).filter(~is_deletion())
        ends_at = coalesce(parse_window_bound("window_end"), "appended_at")
        with staged(latest_df.filter(ends_at <= lit(cutoff))) as expired_df:
            if expired_df.isEmpty():
                return
            unarchived_df = expired_df.join(
                self._table.read(), ["changelog_key", *POSITION_COLUMNS], "left_anti"
            )
            self._table.append(
                unarchived_df, max(self._table.batch_ids(), default=-1) + 1
            )
            tombstone_encoding = Encoding(
                col("changelog_key"),
                lit(None),
                current_timestamp(),
                col("msg_partition"),
            )
            changelog.publish(
                expired_df,
                tombstone_encoding,
                Batch.of("retired", expired_df.select(*POSITION_COLUMNS)),
            )

    def results(self) -> DataFrame:
        """Return the archived result for each key, taking the latest if a key was archived more than once."""
        return last_per_key(self._table.read(), ["changelog_key"], LOG_ORDER).select(
            *KEYED_AGGREGATE_COLUMNS
        )
