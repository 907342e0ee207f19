"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dewline.plans.definitions import load_sql_definition
from dewline.schemas import RECORD_SCHEMA, TABLE_SCHEMAS

BASE_TIME = datetime(2026, 9, 9, 13)
ABSENT = object()


def at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def format_window_bound(seconds: int) -> str:
    """Format a window bound as the ISO 8601 UTC string used in published records."""
    return f"{at(seconds).isoformat()}+00:00"


def make_event(
    name: Any = "e1",
    seconds: float = 5,
    temperature: Any = 25.0,
    sensor: Any = "s1",
    **changes: Any,
) -> bytes:
    """Build a JSON event, valid by default. ``changes`` overrides envelope or payload fields; ``ABSENT`` removes one."""
    timestamp = f"{at(seconds).isoformat(timespec='milliseconds')}Z"
    payload = {
        "sensor_id": sensor,
        "location": "lab",
        "temperature_c": temperature,
        "humidity_pct": 50.0,
    }
    payload = {
        field: resolved
        for field, value in payload.items()
        if (resolved := changes.pop(field, value)) is not ABSENT
    }
    body = {
        "event_id": name,
        "key": sensor,
        "event_time": timestamp,
        "emitted_at": timestamp,
        "schema_version": 1,
    }
    body = {**body, "payload": payload, **changes}
    return json.dumps(
        {field: value for field, value in body.items() if value is not ABSENT}
    ).encode()


def make_timed_records(*timed_values: tuple[float, bytes | None]) -> list[tuple]:
    """Build single-partition records from (arrival seconds, value) pairs, deriving offsets from arrival time."""
    return [
        (0, round(seconds * 1000), at(seconds), b"s1", value)
        for seconds, value in timed_values
    ]


def make_sequential_records(*values: bytes | None) -> list[tuple]:
    """Build records with consecutive offsets from 0, arriving one millisecond apart."""
    return make_timed_records(
        *[(offset / 1000, value) for offset, value in enumerate(values)]
    )


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = RECORD_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_file(
    path: Path, rows: Iterable[Sequence], schema: str = RECORD_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def plain(value: Any) -> Any:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def to_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = zip(*[column.to_pylist() for column in rows.toArrow().columns])
    return [tuple(map(plain, row)) for row in rows]


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order. NaNs compare equal; other floats use a relative or absolute tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0.0:.4f}" for value in row if isinstance(value, float)
        ]

    def values_match(left: Any, right: Any) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
                left != left and right != right
            )
        return left == right

    actual_rows = sorted(to_tuples(actual), key=sort_key)
    expected_rows = sorted(to_tuples(expected), key=sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(expected_rows)


def corrupt_files(directory: Path, pattern: str) -> None:
    """Corrupt the matching files so that any subsequent read fails."""
    files = list(directory.glob(pattern))
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")


def load_duckdb_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def query_reference_rows(name: str, data_dir: str) -> list[tuple]:
    """Run the named reference SQL query in DuckDB and return its rows."""
    with load_duckdb_tables(data_dir) as connection:
        return connection.sql(load_sql_definition(name)).fetchall()


def query_reference_pandas_df(name: str, data_dir: str) -> pd.DataFrame:
    with load_duckdb_tables(data_dir) as connection:
        return connection.sql(load_sql_definition(name)).df()


def assert_matches_reference_sql(
    actual_df: DataFrame, name: str, data_dir: str, **parameters: Any
) -> None:
    with load_duckdb_tables(data_dir) as connection:
        for parameter, value in parameters.items():
            connection.execute(f"SET VARIABLE {parameter} = ?", [value])
        expected = connection.sql(load_sql_definition(name))
        assert actual_df.columns == expected.columns
        expected_rows = expected.fetchall()
    assert expected_rows, "these tables give the query nothing to return"
    assert_same_rows(actual_df, expected_rows)
