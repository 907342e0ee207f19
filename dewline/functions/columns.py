"""Helpers for composing column expressions and controlling how Spark evaluates them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    transform,
    when,
    xxhash64,
)


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def record(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def first_match(cases: Iterable[tuple[Column, Column]]) -> Column:
    """Return the value of the first (condition, value) pair whose condition is true, or null if none match."""
    first, *rest = cases
    case_expr = when(*first)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree so thousands of them do not overflow the stack."""
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:]) if mid else conditions[0]


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once, which Spark does not guarantee inside a ``when`` branch."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of ``struct`` as columns, evaluating it exactly once per row.

    With a plain projection, predicate pushdown inlines the expression into the filter, which would parse
    every record several times. Filters on generator output are not pushed down.
    """
    return df.select("*", inline(array(struct)))


def hash_prefixed_keys(*keys: str) -> list[Column | str]:
    """Prefix ``keys`` with their hash to speed up sort-based operations without changing the grouping.

    Spark's sort is fastest when the first eight bytes of the leading key distinguish groups, which is not the case
    for sensor ids and room names.
    """
    return [xxhash64(*keys), *keys]


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` for joining back to a DataFrame whose join keys may be skewed.

    Spark splits a skewed join only if both sides come directly from a shuffle. Grouping by the keys alone would
    leave this side already partitioned for the join, which disables that optimization.
    """
    return (
        df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def rows_through_current(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rows_before_current(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over rows matching ``condition``, defaulting to 0."""
    return total(when(condition, to_column(value)))
