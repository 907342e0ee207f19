"""Select the first N rows of an ordered log, for trial runs and previews. Zero or less means no limit.

Only the ordering columns are read to find the cutoff. Full rows are then filtered rather than sorted, so rows that
tie on those columns are kept or dropped together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct

from dewline.operators.sequences import SkewAwareWindow, count_before
from dewline.session import get_shuffle_partitions

# Up to this limit, a single task merges the top rows of every partition; above it, rows are numbered in slices.
_SMALL_LIMIT_THRESHOLD = 10_000


def head(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows."""
    return df.filter(_is_within_limit(df, order_by, limit)) if limit > 0 else df


def skip(df: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Return all but the first ``count`` rows."""
    return df.filter(~_is_within_limit(df, order_by, count)) if count > 0 else df


def numbered_head(
    df: DataFrame, order_by: Sequence[str], limit: int, row_number_col: str
) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based row number in ``row_number_col``."""
    return _numbered(head(df, order_by, limit), order_by, limit, row_number_col)


def _numbered(
    df: DataFrame, order_by: Sequence[str], limit: int, row_number_col: str
) -> DataFrame:
    if 0 < limit <= _SMALL_LIMIT_THRESHOLD:
        # Each task emits up to ``limit`` rows, so coalesce to avoid one task per file.
        top_rows = (
            df.coalesce(get_shuffle_partitions(df.sparkSession))
            .orderBy(*order_by)
            .limit(limit)
        )
        return top_rows.withColumn(
            row_number_col, row_number().over(Window.orderBy(*order_by)).cast("bigint")
        )
    ranked = SkewAwareWindow(df, [], order_by).scan(
        df, **{row_number_col: count_before()}
    )
    numbered = ranked.withColumn(row_number_col, col(row_number_col) + 1)
    return numbered.filter(col(row_number_col) <= limit) if limit > 0 else numbered


def _is_within_limit(df: DataFrame, order_by: Sequence[str], limit: int) -> Column:
    cutoff_df = _numbered(df.select(*order_by), order_by, limit, "_number").agg(
        F.max(struct(*order_by)).alias("last")
    )
    cutoff_strings = cutoff_df.select(
        *[col("last")[name].cast("string") for name in order_by]
    ).first()
    cutoff = [
        lit(text).cast(df.schema[name].dataType).alias(name)
        for name, text in zip(order_by, cutoff_strings)
    ]
    # The separate predicate on the leading column is pushed down to the scan and skips row groups past the cutoff.
    return (col(order_by[0]) <= cutoff[0]) & (struct(*order_by) <= struct(*cutoff))
