"""Batch and streaming readers for Parquet files."""

from __future__ import annotations

import re
from collections.abc import Iterable, Set
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dewline.session import configure, get_shuffle_partitions
from dewline.sources.storage import Folder

BATCH_BYTES_SETTING = "spark.dewline.maxBytesPerBatch"

# Target on-disk Parquet bytes per task in a micro-batch.
_BATCH_BYTES_PER_TASK = 128 << 20
# Spark does not split input below this size, even though it can take seconds to parse once decompressed.
_MIN_SPLIT_BYTES = 4 << 20


@dataclass(frozen=True)
class UploadFolder:
    """A landing folder for incoming Parquet files."""

    path: str
    schema: str

    def stream(self, spark: SparkSession, max_bytes: int) -> DataFrame:
        """Stream the files in place, oldest first. This may differ from the arrival order of their rows."""
        return repartition_small_input(
            stream_files(spark, self.path, self.schema, maxBytesPerTrigger=max_bytes),
            self.path,
        )


class NewFiles(NamedTuple):
    rows: DataFrame
    uris: list[str]
    size: int


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum micro-batch size in on-disk Parquet bytes."""
    return int(
        spark.conf.get(BATCH_BYTES_SETTING, None)
        or _BATCH_BYTES_PER_TASK * get_shuffle_partitions(spark)
    )


def get_partitions_for_bytes(spark: SparkSession, size_bytes: int) -> int:
    """Return the session's shuffle partition count, reduced towards one per core for small inputs."""
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, size_bytes // _MIN_SPLIT_BYTES),
    )


def read_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet file, or from a folder and its subfolders."""
    reader = (
        configure(spark)
        .read.schema(schema)
        .option("recursiveFileLookup", not is_hive_partitioned(spark, path))
    )
    return reader.parquet(path).select(*column_names(schema))


def read_new_files(
    spark: SparkSession, path: str, schema: str, seen_uris: Set[str]
) -> NewFiles | None:
    """Like ``read_files``, but skip the files in ``seen_uris``. Return None if there are no new files."""
    df = read_files(spark, path, schema)
    new_uris = sorted(set(df.inputFiles()) - seen_uris)
    if not new_uris:
        return None
    if not seen_uris:
        return NewFiles(df, new_uris, Folder(spark, path).size())
    size_bytes = sum(Folder(spark, _escape_glob(uri)).size() for uri in new_uris)
    return NewFiles(
        read_listed_files(spark, path, schema, new_uris), new_uris, size_bytes
    )


def read_listed_files(
    spark: SparkSession, path: str, schema: str, uris: Iterable[str]
) -> DataFrame:
    """Like ``read_files``, but read only the files in ``uris``."""
    options = {"basePath": path} if is_hive_partitioned(spark, path) else {}
    reader = configure(spark).read.schema(schema).options(**options)
    return reader.parquet(*map(_escape_glob, uris)).select(*column_names(schema))


def _escape_glob(uri: str) -> str:
    """Decode a URI and escape its glob metacharacters so that it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def stream_files(
    spark: SparkSession, path: str, schema: str, **options: int
) -> DataFrame:
    """Like ``read_files``, but return a streaming DataFrame."""
    reader = configure(spark).readStream.schema(schema).options(**options)
    reader = reader.option("recursiveFileLookup", not is_hive_partitioned(spark, path))
    if Folder(spark, path).is_file():
        # The file source requires a folder or a glob pattern; {name} is a glob that matches only that name.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return reader.parquet(path).select(*column_names(schema))


def is_hive_partitioned(spark: SparkSession, path: str) -> bool:
    """Check for partition folders like ``msg_partition=3``, whose column values a recursive lookup would lose."""
    return bool(Folder(spark, path).names("*=*"))


def column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition across all cores if the input is too small for Spark to split; otherwise avoid the shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if Folder(df.sparkSession, path).size() >= num_cores * _MIN_SPLIT_BYTES:
        return df
    # Every table starts with its key columns, and hash partitioning on them avoids a sort.
    return df.repartition(num_cores, *df.columns[:2])
