"""Parquet tables with idempotent per-batch writes."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from dewline.operators.selection import last_per_key
from dewline.sources.files import column_names
from dewline.sources.storage import Folder, OwnedFolder, write_table

_MAX_IN_LIST_VALUES = 4096


class BatchTable:
    """An append-only table with one directory per batch. Only committed batches are visible to readers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = partition_by
        self.columns = column_names(schema)

    def append(self, df: DataFrame, batch_id: int) -> OwnedFolder:
        return write_table(
            df.select(*self.columns),
            f"{self._path}/batch={batch_id}",
            self._partition_by,
        )

    def batch_ids(self, before: float = math.inf) -> list[int]:
        committed_ids = [
            int(name.removeprefix("batch="))
            for name in Folder(self._spark, self._path).finished_tables()
        ]
        return sorted(batch_id for batch_id in committed_ids if batch_id < before)

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        reader = self._spark.read.schema(f"{self._schema}, batch bigint")
        batch_paths = [f"{self._path}/batch={batch_id}" for batch_id in batch_ids]
        df = (
            reader.option("basePath", self._path).parquet(*batch_paths)
            if batch_paths
            else reader.parquet()
        )
        return df.select(*self.columns, "batch")

    def read(self, before: float = math.inf) -> DataFrame:
        return self.read_batches(self.batch_ids(before)).drop("batch")


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each batch writes only its changes and readers select the latest row per key, so upsert cost scales with
    batch size rather than table size. A full snapshot is written every ``snapshot_every`` batches;
    older directories are no longer read and can be left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        snapshot_every: int = 100,
    ):
        self._changes = BatchTable(
            spark, f"{path}/changes", f"{schema}, deleted boolean", partition_by
        )
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema, partition_by)
        self._keys = keys
        self._snapshot_every = snapshot_every

    def is_new(self) -> bool:
        return not self._changes.batch_ids() and not self._snapshots.batch_ids()

    def upsert(
        self, df: DataFrame, batch_id: int, delete_if: Column | None = None
    ) -> None:
        """Insert, update or delete rows by key. ``df`` must contain at most one row per key."""
        _, change_ids = self._batches_to_read(batch_id)
        if len(change_ids) >= self._snapshot_every:
            self._snapshots.append(self.read(before=batch_id), change_ids[-1])
        self._changes.append(
            df.withColumn("deleted", lit(False) if delete_if is None else delete_if),
            batch_id,
        )

    def newest_rows(
        self, where: Column | None = None, before: float = math.inf
    ) -> DataFrame:
        """Return the latest row per key, including its ``batch`` ID and ``deleted`` flag.

        ``where`` is pushed down to the scan, so it must match a key's latest row whenever it matches an older one.
        """
        snapshot_ids, change_ids = self._batches_to_read(before)
        df = self._changes.read_batches(change_ids)
        if snapshot_ids:
            df = df.unionByName(
                self._snapshots.read_batches(snapshot_ids).withColumn(
                    "deleted", lit(False)
                )
            )
        if where is not None:
            df = df.filter(where)
        return (
            last_per_key(df, self._keys, ["batch"])
            if len(snapshot_ids + change_ids) > 1
            else df
        )

    def read(self, where: Column | None = None, before: float = math.inf) -> DataFrame:
        """Read the current rows, or the table as it was prior to batch ID ``before``."""
        return (
            self.newest_rows(where, before)
            .filter(~col("deleted"))
            .drop("deleted", "batch")
        )

    def _batches_to_read(self, before: float) -> tuple[list[int], list[int]]:
        snapshot_ids = self._snapshots.batch_ids(before)[-1:]
        last_snapshot_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batch_ids(before)
            if batch_id > last_snapshot_id
        ]


class CrossBatchState:
    """State persisted between micro-batches, for logic that Spark's built-in stateful operators cannot express.

    Batches alternate between two directories. A batch never overwrites the one it reads, so retries are safe.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._slots = BatchTable(spark, path, schema)
        self._written: dict[int, OwnedFolder] = {}

    def load(self, batch_id: int) -> DataFrame:
        """Load the state saved by the previous batch."""
        return self._slots.read_batches([(batch_id - 1) % 2] if batch_id else []).drop(
            "batch"
        )

    def save(self, df: DataFrame, batch_id: int) -> None:
        if stale_folder := self._written.pop(batch_id % 2, None):
            stale_folder.remove()
        self._written[batch_id % 2] = self._slots.append(df, batch_id % 2)


def build_pruning_filter(df: DataFrame, column: str) -> Column:
    """Build an IN filter from a date or timestamp column of ``df``, or a range filter if it has too many values."""
    data_type = df.schema[column].dataType.simpleString()
    distinct_df = df.select(column).dropna().distinct()
    value_rows = distinct_df.select(col(column).cast("string")).take(
        _MAX_IN_LIST_VALUES + 1
    )
    if len(value_rows) > _MAX_IN_LIST_VALUES:
        min_value, max_value = distinct_df.agg(
            F.min(column).cast("string"), F.max(column).cast("string")
        ).first()
        return col(column).between(
            lit(min_value).cast(data_type), lit(max_value).cast(data_type)
        )
    in_list = ", ".join(f"CAST('{value}' AS {data_type})" for (value,) in value_rows)
    return expr(f"{column} IN ({in_list})") if value_rows else lit(False)
