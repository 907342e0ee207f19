"""Correlate the sensors in each room and cluster them into climate zones.

To avoid an hourly self-join, each sensor is aggregated to one time series and a room's series are hashed into
blocks. Each pair of blocks forms a tile, whose correlations one task computes with a few matrix products. A
typical room fits in one tile, while a very large room is split into many tiles of similar size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    unix_seconds,
    xxhash64,
)

from dewline.functions.columns import record, aggregate_for_skew_join
from dewline.operators.components import find_connected_components
from dewline.operators.readings import room_hourly_means
from dewline.sources.storage import materialize

BLOCK_SENSORS = 512

_PAIR_SCHEMA = "location_name string, sensor_a string, sensor_b string, shared_hours bigint, correlation double"
_TILE_KEY = ("location_name", "low", "high")
_PARTNER_SUMMARY_SCHEMA = (
    "location_name string, sensor_id string, partners bigint, "
    "best_partner string, best_correlation double, worst_partner string, worst_correlation double"
)
_EDGE_SCHEMA = "location_name string, sensor_id string, linked_to string"
# Correlation is not meaningful for a series with a standard deviation below this.
_MIN_STDDEV_C = 0.001
_HOURS_AT_ONCE = 2048


def compute_pairwise_correlations(
    readings: DataFrame, min_hours: int = 24, block_sensors: int = BLOCK_SENSORS
) -> DataFrame:
    """Compute the Pearson correlation of hourly means for sensor pairs sharing at least ``min_hours`` in a room.

    Output size is quadratic in sensors per room, unlike that of ``summarize_partners`` and ``climate_zones``.
    """

    def correlate_pairs(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("sensor_id")
        shared_hours, correlation, pair_mask = _correlate(tile, min_hours)
        left_idx, right_idx = np.nonzero(np.triu(pair_mask, 1))
        return pa.table(
            {
                "location_name": tile["location_name"].take(left_idx),
                "sensor_a": tile["sensor_id"].take(left_idx),
                "sensor_b": tile["sensor_id"].take(right_idx),
                "shared_hours": shared_hours[left_idx, right_idx].astype(np.int64),
                "correlation": pa.array(
                    correlation[left_idx, right_idx], from_pandas=True
                ),
            }
        )

    return _group_into_tiles(
        _collect_sensor_series(readings), min_hours, block_sensors
    ).applyInArrow(correlate_pairs, _PAIR_SCHEMA)


def summarize_partners(
    readings: DataFrame, min_hours: int = 24, block_sensors: int = BLOCK_SENSORS
) -> DataFrame:
    """Count ``partners`` with a defined correlation and find the most and least correlated, per sensor and room.

    A best correlation near 1 indicates a redundant sensor; a low one indicates an isolated sensor. Correlations are
    rounded to nine decimals and ties go to the lowest ID. Tiles emit one row per sensor, never one per pair.
    """

    def summarize_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("sensor_id")
        _, correlation, pair_mask = _correlate(tile, min_hours)
        valid_mask = pair_mask & ~np.isnan(correlation) & ~np.eye(len(tile), dtype=bool)
        row_idx = np.flatnonzero(valid_mask.any(axis=1))
        values = np.where(valid_mask, correlation.round(9), np.nan)[row_idx]
        summary = (
            tile.select(["location_name", "sensor_id"])
            .take(row_idx)
            .append_column("partners", [valid_mask[row_idx].sum(1)])
        )
        for prefix, partner_idx in (
            ("best", np.nanargmax(values, axis=1)),
            ("worst", np.nanargmin(values, axis=1)),
        ):
            summary = summary.append_column(
                f"{prefix}_partner", tile["sensor_id"].take(partner_idx)
            )
            summary = summary.append_column(
                f"{prefix}_correlation", [values[np.arange(len(row_idx)), partner_idx]]
            )
        return summary

    best = F.min(record(negated=-col("best_correlation"), partner=col("best_partner")))
    worst = F.min(
        record(correlation=col("worst_correlation"), partner=col("worst_partner"))
    )
    tile_summaries = _group_into_tiles(
        _collect_sensor_series(readings), min_hours, block_sensors
    ).applyInArrow(summarize_tile, _PARTNER_SUMMARY_SCHEMA)
    return tile_summaries.groupBy("location_name", "sensor_id").agg(
        F.sum("partners").alias("partners"),
        best["partner"].alias("best_partner"),
        (-best["negated"]).alias("best_correlation"),
        worst["partner"].alias("worst_partner"),
        worst["correlation"].alias("worst_correlation"),
    )


def climate_zones(
    readings: DataFrame,
    min_correlation: float = 0.9,
    min_hours: int = 24,
    block_sensors: int = BLOCK_SENSORS,
) -> DataFrame:
    """Group each room's highly correlated sensors into zones (connected components), labeled by lowest sensor ID."""

    def build_edges(tile: pa.Table) -> pa.Table:
        """Return one edge per sensor, to the lowest sensor ID in its connected component within the tile."""
        tile = tile.sort_by("sensor_id")
        _, correlation, pair_mask = _correlate(tile, min_hours)
        labels = _label_connected_components(
            pair_mask & (correlation >= min_correlation)
        )
        return tile.select(["location_name", "sensor_id"]).append_column(
            "linked_to", tile["sensor_id"].take(labels)
        )

    series = _collect_sensor_series(readings)
    node = struct("location_name", "sensor_id").alias("node")
    neighbor = struct("location_name", col("linked_to").alias("sensor_id")).alias(
        "other"
    )
    components = find_connected_components(
        _group_into_tiles(series, min_hours, block_sensors)
        .applyInArrow(build_edges, _EDGE_SCHEMA)
        .select(node, neighbor)
    )
    zone_sizes = aggregate_for_skew_join(
        components, ["root"], (count("*") + 1).alias("zone_size")
    )
    assignments = (
        series.select(node)
        .join(components, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    return assignments.join(zone_sizes, "root", "left").select(
        "node.*",
        col("root.sensor_id").alias("zone_id"),
        coalesce("zone_size", lit(1)).alias("zone_size"),
    )


def _collect_sensor_series(readings: DataFrame) -> DataFrame:
    """Collect hourly means into one row per room and sensor. Array length is bounded by the time span."""
    point = struct(unix_seconds("hour_start").alias("hour"), "mean_c")
    points = sort_array(collect_list(point)).alias("points")
    series = (
        room_hourly_means(readings).groupBy("location_name", "sensor_id").agg(points)
    )
    return materialize(
        series.select("location_name", "sensor_id", "points.hour", "points.mean_c")
    )


def _group_into_tiles(
    series: DataFrame, min_hours: int, block_sensors: int
) -> GroupedData:
    eligible_series = series.where(size("hour") >= min_hours)
    block_counts = aggregate_for_skew_join(
        eligible_series,
        ["location_name"],
        ceil(count("*") / block_sensors).alias("blocks"),
    )
    with_block = eligible_series.join(block_counts, "location_name").withColumn(
        "block", pmod(xxhash64("sensor_id"), "blocks")
    )
    replicated = with_block.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )
    with_tile_key = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    # Without repartitioning, Spark would reuse the join's partitioning and send all of a room's tiles to one task.
    return with_tile_key.repartition(*_TILE_KEY).groupBy(*_TILE_KEY)


def _correlate(
    tile: pa.Table, min_hours: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return square matrices of shared hours, correlation (NaN if undefined) and eligible pairs owned by this tile."""
    shared_hours, sums, sum_squares, sum_products = _sums_over_common_hours(tile)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = sums / shared_hours
        stddev = np.sqrt(sum_squares / shared_hours - mean**2)
        stddev[stddev < _MIN_STDDEV_C] = np.nan
        correlation = (sum_products / shared_hours - mean * mean.T) / (
            stddev * stddev.T
        )
    block_ids = tile["block"].to_numpy()
    belongs_to_tile = (block_ids[:, None] != block_ids) | (
        tile["low"][0] == tile["high"][0]
    )
    return (
        shared_hours,
        np.clip(correlation, -1, 1),
        belongs_to_tile & (shared_hours >= min_hours),
    )


def _sums_over_common_hours(tile: pa.Table) -> np.ndarray:
    """Compute count, sum(x), sum(x**2) and sum(x * y) over the shared hours of each pair of centered series.

    Dense matrices are built one chunk of hours at a time to bound their size, regardless of history length.
    """
    row_idx = pc.list_parent_indices(tile["hour"].combine_chunks()).to_numpy()
    hours, col_idx = np.unique(
        pc.list_flatten(tile["hour"]).to_numpy(), return_inverse=True
    )
    means = pc.list_flatten(tile["mean_c"]).to_numpy()
    # Center each series first to avoid losing precision when these sums are subtracted.
    centered = means - (np.bincount(row_idx, means) / np.bincount(row_idx))[row_idx]

    sums = np.zeros((4, len(tile), len(tile)))
    for chunk_start in range(0, len(hours), _HOURS_AT_ONCE):
        in_chunk = (col_idx >= chunk_start) & (col_idx < chunk_start + _HOURS_AT_ONCE)
        indices = row_idx[in_chunk], col_idx[in_chunk] - chunk_start
        present, values = np.zeros(
            (2, len(tile), min(_HOURS_AT_ONCE, len(hours) - chunk_start))
        )
        present[indices], values[indices] = 1, centered[in_chunk]
        sums += [
            present @ present.T,
            values @ present.T,
            values**2 @ present.T,
            values @ values.T,
        ]
    return sums


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        new_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1).clip(max=labels)
        )
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]
