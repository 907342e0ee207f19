"""Corpus table readers and shared Spark utilities for the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from typing import Any, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from dewline.functions.columns import total
from dewline.llm.arrays import slice_by_size
from dewline.session import configure, settings
from dewline.sources.files import read_files, repartition_small_input
from dewline.sources.tables import table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Per-row overhead added to the text size, so that byte limits also bound the number of empty rows.
_ROW_OVERHEAD_BYTES = 128
# NumPy is fastest on arrays that fit in the CPU cache.
_CHUNK_BYTES = 256 << 10
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_DISK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

Built = TypeVar("Built")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, name), TABLES[name])


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning small inputs to use all cores."""
    return repartition_small_input(
        read_corpus_table(spark, data_dir, "documents"),
        table_path(data_dir, "documents"),
    )


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    _configure_arrow_batch_size(documents.sparkSession)
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitized_text().alias("text")
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the total size as the byte length of ``text`` plus a fixed overhead per row."""
    return df.agg(
        total(octet_length("text").cast("bigint") + _ROW_OVERHEAD_BYTES)
    ).first()[0]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch on row boundaries into evenly sized chunks of roughly ``target_bytes``."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        num_chunks = max(1, round(row_sizes.sum() / target_bytes))
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(row_sizes, row_sizes.sum() // num_chunks + 1)
        )


def map_text(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array | list], result_type: str
) -> Column:
    """Apply ``func`` to ``sanitized_text`` as an Arrow UDF. It must map an array of texts to one value per text."""
    _configure_arrow_batch_size(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
        results = [pa.array(func(chunk["text"]), arrow_type) for chunk in chunks]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply_in_chunks, result_type)(sanitized_text())


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Return a lazy getter for use in tasks. Each Python worker calls ``factory`` once with the broadcast ``args``."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        worker_cache = broadcast.value
        if "built" not in worker_cache:
            worker_cache["built"] = factory(*worker_cache["arguments"])
        return worker_cache["built"]

    return get_or_create


def low_disk_staging(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that compresses staged tables with zstd and cleans up their shuffle files eagerly."""
    return settings(spark, _LOW_DISK_CONF)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless a size is already configured, since each task holds several copies of a batch."""
    configure(spark).conf.set(
        _ARROW_BATCH_SETTING, spark.conf.get(_ARROW_BATCH_SETTING, None) or "8m"
    )
