"""Top-N selection per group. Each task limits its rows before the shuffle, so none receives a large group in full."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from dewline.functions.columns import hash_prefixed_keys


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit before the shuffle too, up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    window = Window.partitionBy(*hash_prefixed_keys(*keys)).orderBy(*order_by)
    return df.withColumn("place", row_number().over(window)).filter(
        col("place") <= limit
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key in the given order."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key in the given order."""
    return top_per_group(df, keys, [desc(name) for name in order_by], 1).drop("place")
