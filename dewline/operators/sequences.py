"""Skew-aware window computations over the ordered rows of each key.

A window partitioned by sensor puts all rows of the busiest sensor into one task. ``SkewAwareWindow`` instead
splits hot keys into contiguous ranges (slices), evaluates the window within each slice, and corrects the
result using one partial aggregate per slice. The split points come from a sample, but affect only load
balancing: results are exact for any split points. Keys too small to split incur only a regular window's cost.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    count_if,
    floor,
    get,
    greatest,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dewline.functions.columns import (
    to_column,
    rows_before_current,
    record,
    rows_through_current,
    with_struct_fields,
)
from dewline.session import get_shuffle_partitions

SLICE = "_slice"
MIN_SLICE_ROWS_SETTING = "spark.dewline.minSliceRows"

_LANE_COLUMN = "_lane"
_MIN_SLICE_ROWS = 25_000
_SLICES_PER_TASK = 16
_SAMPLES_PER_SLICE = 16
# Below this many slices' worth of rows, sampling and merging slices cost more than any straggler task.
_MIN_SLICES = 10

Aggregate = Callable[[Column], Column]


class Scan(NamedTuple):
    """A window computation that can be combined across slices using partial aggregates.

    ``over`` is applied to the rows of a slice and again to the partial aggregates of a key's slices.
    ``summary`` computes a slice's partial aggregate from its rows' values and sort keys. ``merge`` combines
    the cross-slice result with the result within the row's own slice.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> Scan:
    """Build a scan for the sum over the key's preceding rows, or 0 if there are none."""
    return Scan(
        to_column(value),
        lambda col, window: coalesce(
            F.sum(col).over(rows_before_current(window)), lit(0)
        ),
        lambda col, sort_key: F.sum(col),
        lambda cross_slice, in_slice: coalesce(cross_slice + in_slice, in_slice),
    )


def max_before(value: Column | str) -> Scan:
    """Build a scan for the maximum over the key's preceding rows."""
    return Scan(
        to_column(value),
        lambda col, window: F.max(col).over(rows_before_current(window)),
        lambda col, sort_key: F.max(col),
        greatest,
    )


def previous_value(value: Column | str) -> Scan:
    """Build a scan for the last non-null value in the key's preceding rows."""
    return Scan(
        to_column(value),
        lambda col, window: last(col, ignorenulls=True).over(
            rows_before_current(window)
        ),
        lambda col, sort_key: max_by(col, when(col.isNotNull(), sort_key)),
        lambda cross_slice, in_slice: coalesce(in_slice, cross_slice),
    )


def next_value(value: Column | str) -> Scan:
    """Build a scan for the next row's value. The column must not contain nulls."""
    return Scan(
        to_column(value),
        lambda col, window: lead(col).over(window),
        min_by,
        lambda cross_slice, in_slice: coalesce(in_slice, cross_slice),
    )


def first_value(value: Column | str) -> Scan:
    """Build a scan for the value in the key's first row. The column must not contain nulls."""
    return Scan(
        to_column(value),
        lambda col, window: F.first(col).over(rows_through_current(window)),
        min_by,
        coalesce,
    )


def count_before() -> Scan:
    """Build a scan that counts the key's preceding rows."""
    return sum_before(lit(1))


def count_all() -> Scan:
    """Build a scan that counts all of the key's rows."""
    return Scan(
        lit(1),
        lambda col, window: F.sum(col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        lambda col, sort_key: F.sum(col),
        coalesce,
    )


class SkewAwareWindow:
    """A window partitioned by key and ordered by non-null columns, with hot keys split into slices.

    ``reference_df`` is counted and sampled to choose split points, so it should be cheap to read. It only
    needs the same distribution as the DataFrames passed to the methods, so a raw table can be used in place
    of its cleaned version. If its row count is known, pass it as ``total`` to skip the count.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        total: int | None = None,
    ):
        self.keys, self.order = list(keys), list(order)
        self._key_hash = xxhash64(lit(0), *self.keys).alias("_key_hash")
        self._cuts, self._most_cuts = self._find_cuts(
            reference_df, reference_df.count() if total is None else total
        )

    @property
    def has_cuts(self) -> bool:
        return self._cuts is not None

    def sliced(self, df: DataFrame, only_cut_keys: bool = False) -> DataFrame:
        """Add ``SLICE`` and repartition by key and slice, for use with ``within_slice`` windows."""
        # Sorting by a hash first is faster than sorting by keys with a common prefix.
        hashed_df = self._numbered(df, only_cut_keys).withColumn(
            _LANE_COLUMN, xxhash64(*self.keys, SLICE)
        )
        return hashed_df.repartition(_LANE_COLUMN)

    def within_slice(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(_LANE_COLUMN, *self.keys, SLICE, *extra_keys).orderBy(
            *self.order
        )

    def join_slices(self, sliced_df: DataFrame, per_slice_df: DataFrame) -> DataFrame:
        """Broadcast join a table with one row per slice of the split keys. The split count keeps it small."""
        # A struct join key makes the join null-safe.
        join_key = struct(*self.keys, SLICE)
        lookup_df = per_slice_df.withColumn("_name", join_key).drop(*self.keys, SLICE)
        return (
            sliced_df.withColumn("_name", join_key)
            .join(broadcast(lookup_df), "_name", "left")
            .drop("_name")
        )

    def scan(
        self, df: DataFrame, equivalent_df: DataFrame | None = None, /, **scans: Scan
    ) -> DataFrame:
        """Add one column per scan. If any key is split, the input is read again, from ``equivalent_df`` if given."""
        window = self.within_slice()
        result = self.sliced(df).withColumns(
            {name: scan.over(scan.value, window) for name, scan in scans.items()}
        )
        if not self.has_cuts:
            return result.drop(SLICE, _LANE_COLUMN)
        sort_key = struct(*self.order)
        cross_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        aliases = {name: f"_across_{name}" for name in scans}
        cross_slice_df = (
            self._numbered(
                df if equivalent_df is None else equivalent_df, only_cut_keys=True
            )
            .groupBy(SLICE, *self.keys)
            .agg(
                *[
                    scan.summary(scan.value, sort_key).alias(aliases[name])
                    for name, scan in scans.items()
                ]
            )
            .withColumns(
                {
                    aliases[name]: scan.over(F.col(aliases[name]), cross_window)
                    for name, scan in scans.items()
                }
            )
        )
        merged = {
            name: scan.merge(F.col(aliases[name]), F.col(name))
            for name, scan in scans.items()
        }
        return (
            self.join_slices(result, cross_slice_df)
            .withColumns(merged)
            .drop(SLICE, _LANE_COLUMN, *aliases.values())
        )

    def runs(
        self,
        df: DataFrame,
        continues: Callable[[Column, Column], Column],
        keep: Column,
        totals: Mapping[str, tuple[Aggregate, Column]],
    ) -> DataFrame:
        """Return one row per maximal run of consecutive rows satisfying ``continues(prev, curr)`` (gaps and islands).

        Each run has the keys, its ``first`` and ``last`` rows as structs, and the ``totals``, each a sum, minimum
        or maximum of a column. Only runs that satisfy the ``keep`` predicate are returned.
        """
        agg_exprs = [
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("_at_edge").alias("_at_edge"),
        ]
        agg_exprs += [
            agg_func(F.col(name)).alias(name) for name, (agg_func, _) in totals.items()
        ]

        def merge_segments(
            segments: DataFrame, window: WindowSpec, *partition_cols: str
        ) -> DataFrame:
            run_id = count_if(~F.col("_goes_on")).over(rows_through_current(window))
            return (
                segments.withColumn("_run", run_id)
                .groupBy(*partition_cols, "_run")
                .agg(*agg_exprs)
            )

        window, first = self.within_slice(), F.col("first")
        row_struct = struct(
            *self.order,
            *[name for name in df.columns if name not in (*self.keys, *self.order)],
        )
        adjacent_rows = {
            "_before": lag(first).over(window),
            "_after": lead(first).over(window),
        }
        row_segments = (
            self.sliced(df).withColumn("first", row_struct).withColumns(adjacent_rows)
        )
        row_segments = row_segments.withColumns(
            {
                "last": first,
                "_goes_on": continues(F.col("_before"), first).eqNullSafe(True),
                "_at_edge": isnull("_before") | isnull("_after"),
                **{name: value for name, (_, value) in totals.items()},
            }
        )
        # Most rows form no run with either adjacent row and can be filtered out before aggregating.
        candidates = row_segments.filter(
            F.col("_goes_on")
            | continues(first, F.col("_after"))
            | F.col("_at_edge")
            | keep
        )
        segments = merge_segments(candidates, window, _LANE_COLUMN, *self.keys, SLICE)
        if self.has_cuts:
            # Only a slice's first and last segments can cross a slice boundary. Every interior segment gets
            # its own window partition, so a key sends at most two rows per slice to a single task.
            interior_id = when(~F.col("_at_edge"), struct(SLICE, "_run"))
            window = Window.partitionBy(*self.keys, "_alone").orderBy(SLICE, "first")
            extends_run = (lag(SLICE).over(window) != F.col(SLICE)) & continues(
                lag("last").over(window), first
            )
            segments = segments.filter(F.col("_at_edge") | keep).withColumn(
                "_alone", interior_id
            )
            segments = merge_segments(
                segments.withColumn("_goes_on", extends_run.eqNullSafe(True)),
                window,
                *self.keys,
                "_alone",
            )
        return segments.filter(keep).select(*self.keys, "first", "last", *totals)

    def _numbered(self, df: DataFrame, only_cut_keys: bool) -> DataFrame:
        """Add ``SLICE``: the number of the key's split points at or before the row, found by binary search."""
        if not self.has_cuts:
            return df.withColumn(SLICE, lit(0))
        keyed_df = df.select("*", self._key_hash, struct(*self.order).alias("_at"))
        search_df = keyed_df.join(
            broadcast(self._cuts), "_key_hash", "inner" if only_cut_keys else "left"
        )
        slice_index = lit(0)
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate = slice_index + (1 << bit)
            next_index = when(
                get("_cuts", candidate - 1) <= F.col("_at"), candidate
            ).otherwise(slice_index)
            # With plain projections, the optimiser would inline each step into the next three times.
            search_df = with_struct_fields(
                search_df, record(**{f"_passed_{bit}": next_index})
            )
            slice_index = F.col(f"_passed_{bit}")
        return search_df.select(*df.columns, slice_index.alias(SLICE))

    def _find_cuts(
        self, reference_df: DataFrame, total: int
    ) -> tuple[DataFrame | None, int]:
        """Return the split points of each hot key and the maximum number of split points for any key.

        Across all keys, this targets a fixed number of slices per shuffle task.
        """
        spark = reference_df.sparkSession
        # Without partition keys, splitting is the only source of parallelism, so split even small inputs.
        min_slice_rows = (
            int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
            if self.keys
            else 1
        )
        if total < _MIN_SLICES * min_slice_rows:
            return None, 0
        slice_rows = max(
            min_slice_rows, total // (_SLICES_PER_TASK * get_shuffle_partitions(spark))
        )
        slice_samples = min(_SAMPLES_PER_SLICE, slice_rows)
        sample_df = reference_df.sample(slice_samples / slice_rows, seed=0).select(
            self._key_hash, struct(*self.order).alias("at")
        )
        row_index = row_number().over(Window.partitionBy("_key_hash").orderBy("at")) - 1
        bounds_df = sample_df.withColumn(
            SLICE, floor(row_index / slice_samples)
        ).filter(F.col(SLICE) > 0)
        bounds_df = bounds_df.groupBy("_key_hash", SLICE).agg(F.min("at").alias("at"))
        split_points = (
            bounds_df.groupBy("_key_hash")
            .agg(sort_array(collect_list("at")).alias("_cuts"))
            .toArrow()
        )
        if split_points.num_rows == 0:
            return None, 0
        return spark.createDataFrame(split_points), max(
            len(points) for points in split_points["_cuts"]
        )
