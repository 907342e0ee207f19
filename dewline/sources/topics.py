"""Topics of binary key-value records, backed by Kafka or a Parquet directory.

Both backends return the columns of ``schemas.RECORD_SCHEMA`` and serialize rows with an ``Encoding``,
so jobs can use them interchangeably.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.streaming.listener import SourceProgress

from dewline.functions.columns import record
from dewline.schemas import RECORD_SCHEMA
from dewline.session import configure, get_partitions_for_rows
from dewline.sources.files import (
    UploadFolder,
    is_hive_partitioned,
    read_files,
    repartition_small_input,
)
from dewline.sources.storage import Folder, write_table

DEFAULT_PARTITIONS = 12

# Require acks from all in-sync replicas; allow one in-flight request so retries preserve ordering.
_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.max.in.flight.requests.per.connection": "1",
}
# monotonically_increasing_id() uses this many low bits for the row index and the rest for the partition ID.
_ROW_BITS = 33


class Encoding(NamedTuple):
    """Expressions that serialize a row to a record. Applied after the shuffle to keep shuffled rows narrow.

    Kafka ignores ``appended_at`` and assigns its own timestamp. ``partition`` is derived from the key unless set.
    The columns in ``headers`` are sent as Kafka headers, or stored as extra columns by ``FolderTopic``.
    """

    key: Column
    value: Column
    appended_at: Column
    partition: Column | None = None
    headers: Sequence[str] = ()


class Batch(NamedTuple):
    """Metadata for one publish call: an idempotency key (``name``) and an optional upper bound on the row count.

    The bound may be loose, so ``expected_rows`` determines the number of tasks.
    """

    name: str
    most_rows: int | None = None
    expected_rows: int = 0

    @classmethod
    def of(cls, job_name: str, df: DataFrame, *parameters: object) -> Batch:
        """Create a batch named by a hash of its rows and parameters, independent of row location and order."""
        # xxhash64 skips nulls, so include a null indicator for each column.
        row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
        row_count, *checksums = (
            df.select(row_hash.alias("hash"))
            .agg(count("*"), bit_xor("hash"), F.sum(shiftright("hash", 44)))
            .first()
        )
        digest = hashlib.sha256(
            repr((row_count, checksums, parameters)).encode()
        ).hexdigest()
        return cls(
            f"{job_name}-{digest[:24]}", most_rows=row_count, expected_rows=row_count
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic with one subdirectory per published batch.

    Keys are hashed into ``partitions`` topic partitions, which are only column values and do not limit parallelism.
    Multiple jobs may publish to the same directory, but not concurrently.
    """

    path: str
    partitions: int = DEFAULT_PARTITIONS
    schema: ClassVar[str] = RECORD_SCHEMA

    def read(self, spark: SparkSession, headers: str = "") -> DataFrame:
        """Read all records, including any header columns declared in the DDL string ``headers``."""
        return repartition_small_input(
            read_files(
                spark,
                self.path,
                f"{RECORD_SCHEMA}, {headers}" if headers else RECORD_SCHEMA,
            ),
            self.path,
        )

    def stream(self, spark: SparkSession, max_bytes: int) -> DataFrame:
        return UploadFolder(self.path, RECORD_SCHEMA).stream(spark, max_bytes)

    def prepare(self, spark: SparkSession) -> None:
        """Create the topic directory so it is readable even if nothing is published."""
        folder = Folder(spark, self.path)
        if folder.is_file() or is_hive_partitioned(spark, self.path):
            raise ValueError(
                f"records cannot be added to {self.path}, which is one file or is split by a column"
            )
        folder.create()

    def publish(
        self,
        df: DataFrame,
        encoding: Encoding,
        batch: Batch,
        order_by: Sequence[str] = (),
        distinct: bool = False,
    ) -> bool:
        """Append records atomically. Return False without writing if the batch was already published.

        ``order_by`` is required if a key has multiple rows in the batch. Rows are then range-partitioned and
        each task gets its own offset range, preserving a key's topic partition and ordering even when
        multiple tasks write it. With ``distinct``, rows are deduplicated using the same shuffle.
        Each task buffers all its rows for sorting, so the task count scales with batch size to bound task size.
        """
        spark = df.sparkSession
        self.prepare(spark)
        folder = Folder(spark, self.path)
        num_tasks = get_partitions_for_rows(spark, batch.expected_rows)
        if folder.names(f"*+*-{batch.name}"):
            return False
        batch_number, first_offset = self._next_batch(spark)

        keyed_df = df.withColumns(
            {"_hash": xxhash64(encoding.key), "_key": encoding.key}
        )
        sort_columns = ["_hash", "_key", *order_by]
        shuffled_df = (
            keyed_df.repartitionByRange(num_tasks, *sort_columns)
            if order_by
            else keyed_df.repartition(num_tasks, "_key")
        )
        # Sorting also keeps offset assignment deterministic across task retries.
        sorted_df = (
            shuffled_df.distinct() if distinct else shuffled_df
        ).sortWithinPartitions(*sort_columns)
        task_index = shiftright("_id", _ROW_BITS)
        row_index = col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
        if order_by:
            relative_offset = (
                task_index
                * min(
                    df.count() if batch.most_rows is None else batch.most_rows,
                    1 << _ROW_BITS,
                )
                + row_index
            )
        else:
            relative_offset = row_index * num_tasks + task_index
        key_partition = pmod(F.hash("_key"), lit(self.partitions))
        records = sorted_df.withColumn("_id", monotonically_increasing_id()).select(
            (key_partition if encoding.partition is None else encoding.partition).alias(
                "msg_partition"
            ),
            (relative_offset + first_offset).alias("msg_offset"),
            encoding.appended_at.alias("appended_at"),
            col("_key").cast("binary").alias("msg_key"),
            encoding.value.cast("binary").alias("msg_value"),
            *encoding.headers,
        )
        # Readers skip the staging directory because its name starts with an underscore.
        write_table(
            records, f"{self.path}/{(staging_dir := f'_pending-{uuid.uuid4().hex}')}"
        )
        folder.move(
            staging_dir, f"{self.path}/{batch_number:010d}+{first_offset}-{batch.name}"
        )
        return True

    def _next_batch(self, spark: SparkSession) -> tuple[int, int]:
        """Return the next batch number and a starting offset greater than all existing offsets."""
        folder = Folder(spark, self.path)
        if last_batch_dir := folder.last_name("[0-9]*+[0-9]*-*"):
            batch_number, first_offset = map(
                int, last_batch_dir.partition("-")[0].split("+")
            )
        elif folder.names("[^_.]*"):
            batch_number, first_offset = -1, 0
        else:
            return 0, 0
        (max_offset,) = (
            read_files(spark, f"{self.path}/{last_batch_dir or ''}", RECORD_SCHEMA)
            .agg(F.max("msg_offset"))
            .first()
        )
        return batch_number + 1, (
            first_offset if max_offset is None else max(first_offset, max_offset + 1)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read from its earliest offset. Requires the ``spark-sql-kafka`` package.

    Consumer offsets are stored in Spark checkpoints and are not committed to the broker.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **_PRODUCER_OPTIONS,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_broker_columns(
            configure(spark).read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self, spark: SparkSession, max_records: int = 0) -> DataFrame:
        """Stream the topic, limiting each micro-batch to ``max_records`` if it is positive."""
        options = self.read_options() | (
            {"maxOffsetsPerTrigger": str(max_records)} if max_records > 0 else {}
        )
        return from_broker_columns(
            configure(spark).readStream.format("kafka").options(**options).load()
        )

    def prepare(self, spark: SparkSession) -> None:
        """No-op: Kafka topics are provisioned by the cluster administrator."""

    def publish(
        self,
        df: DataFrame,
        encoding: Encoding,
        batch: Batch,
        order_by: Sequence[str] = (),
        distinct: bool = False,
    ) -> bool:
        """Publish records with at-least-once delivery; stable keys make batch retries safe."""
        records = to_broker_columns(
            df.distinct() if distinct else df, encoding, order_by
        )
        records.write.format("kafka").options(**self.write_options()).save()
        return True

    def backlog(self, progress: SourceProgress) -> dict[int, int]:
        """Return the consumer lag, in offsets, for each partition."""
        consumed_offsets = json.loads(progress.endOffset)[self.topic]
        latest_offsets = json.loads(progress.latestOffset)[self.topic]
        return {
            int(partition): offset - consumed_offsets.get(partition, 0)
            for partition, offset in latest_offsets.items()
        }


Topic = FolderTopic | KafkaTopic


def open_topic(
    location: str,
    broker_options: Mapping[str, str] | None = None,
    partitions: int = DEFAULT_PARTITIONS,
) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/topic``, otherwise a ``FolderTopic``."""
    if not location.startswith("kafka://"):
        return FolderTopic(location, partitions)
    servers, _, topic = location.removeprefix("kafka://").partition("/")
    if not servers or not topic:
        raise ValueError(f"expected kafka://host:port/topic, got {location}")
    return KafkaTopic(servers, topic, broker_options or {})


def from_broker_columns(df: DataFrame) -> DataFrame:
    return df.select(
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("appended_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def to_broker_columns(
    df: DataFrame, encoding: Encoding, order_by: Sequence[str]
) -> DataFrame:
    if order_by:
        # Kafka only guarantees ordering per producer, so a key cannot be split across tasks.
        df = df.repartition(encoding.key).sortWithinPartitions(*order_by)
    columns = {
        "key": encoding.key.cast("binary"),
        "value": encoding.value.cast("binary"),
    }
    if encoding.partition is not None:
        columns["partition"] = encoding.partition
    if encoding.headers:
        headers = [
            record(key=lit(name), value=col(name).cast("string").cast("binary"))
            for name in encoding.headers
        ]
        columns["headers"] = array(*headers)
    return df.select(*[column.alias(name) for name, column in columns.items()])
