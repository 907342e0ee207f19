"""Spark session settings for correct results and faster job startup."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import dewline

REQUIRED_SETTINGS = {
    # Windows, dates and formatted window bounds all use UTC.
    "spark.sql.session.timeZone": "UTC",
    # If a JSON object has duplicate keys, keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the INT96 default, this encoding has the statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Set these on the session builder, since they cannot be changed later. They only affect performance.
STARTUP_SETTINGS = {
    # With isolation, each stream gets its own class loader and has to recompile and warm up all its code.
    "spark.sql.artifact.isolation.enabled": "false",
    # One job's plans need more than the default 100 classes, so each batch would evict the previous batch's entries.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the Python call site of each column takes several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
ROWS_PER_TASK_SETTING = "spark.dewline.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 250_000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings. Every reader in ``dewline.sources`` calls this."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    # Serialize the few NumPy helpers with their tasks so executors do not need the package installed.
    cloudpickle.register_pickle_by_value(dewline)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, defaulting to one per core."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count for a task that buffers all its input, such as a sort."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, None) or _DEFAULT_ROWS_PER_TASK)


def get_partitions_for_rows(spark: SparkSession, num_rows: int) -> int:
    """Return ``get_shuffle_partitions``, increased if needed to stay within ``get_rows_per_task`` rows each."""
    return max(
        get_shuffle_partitions(spark), math.ceil(num_rows / get_rows_per_task(spark))
    )
