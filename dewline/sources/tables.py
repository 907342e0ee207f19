"""Readers for input tables stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dewline.schemas import TABLE_SCHEMAS
from dewline.sources.files import UploadFolder, read_files
from dewline.sources.topics import FolderTopic


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_with_table_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet at any path with the declared schema of the named table."""
    return read_files(spark, path, TABLE_SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_with_table_schema(spark, table_path(data_dir, name), name)


def table_source(data_dir: str, name: str) -> UploadFolder:
    """Return a streaming source for the named table."""
    return UploadFolder(table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event log, repartitioned as needed for parallel parsing."""
    return FolderTopic(table_path(data_dir, "event_log")).read(spark)


def read_changelog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw result changelog, repartitioned as needed for parallel parsing."""
    return FolderTopic(table_path(data_dir, "aggregate_log")).read(spark)
