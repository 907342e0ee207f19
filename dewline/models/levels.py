"""Detect sustained level shifts in each sensor's history using binary segmentation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dewline.operators.readings import compute_hourly_means, usable_readings

_SEGMENT_SCHEMA = "sensor_id string, first_hour timestamp, last_hour timestamp, hourly_means bigint, level_c double"
_TIE_TOLERANCE = 1e-9


def segment_by_level_shifts(
    readings: DataFrame, min_hours: int = 24, min_shift_c: float = 1.0
) -> DataFrame:
    """Split each sensor's series at shifts above ``min_shift_c`` into segments of at least ``min_hours`` hourly means.

    Each group has one value per hour (under 9,000 a year), regardless of how many readings the sensor produced.
    """

    def segment_series(hourly_means: pa.Table) -> pa.Table:
        hourly_means = hourly_means.sort_by("hour_start")
        values = hourly_means["mean_c"].to_numpy()
        starts = np.array(_find_segment_starts(values, min_hours, min_shift_c))
        sizes = np.diff(starts, append=len(values))
        return pa.table(
            {
                "sensor_id": hourly_means["sensor_id"].take(starts),
                "first_hour": hourly_means["hour_start"].take(starts),
                "last_hour": hourly_means["hour_start"].take(starts + sizes - 1),
                "hourly_means": sizes,
                "level_c": np.add.reduceat(values, starts) / sizes,
            }
        )

    return (
        compute_hourly_means(usable_readings(readings), "sensor_id")
        .groupBy("sensor_id")
        .applyInArrow(segment_series, _SEGMENT_SCHEMA)
    )


def _find_segment_starts(
    values: np.ndarray, min_size: int, min_shift: float
) -> list[int]:
    starts, pending = [0], [(0, len(values))]
    while pending:
        start, end = pending.pop()
        size = end - start
        if size < 2 * min_size:
            continue
        left_sizes = np.arange(min_size, size - min_size + 1)
        cusum = np.cumsum(values[start:end] - values[start:end].mean())[left_sizes - 1]
        shift = cusum * size / (left_sizes * (size - left_sizes))
        # Reduction in the sum of squared errors for each candidate split.
        gain = cusum * shift
        best_idx = np.argmax(gain >= gain.max() - _TIE_TOLERANCE)
        if round(abs(float(shift[best_idx])), 6) > min_shift:
            change_point = start + int(left_sizes[best_idx])
            starts.append(change_point)
            pending += [(start, change_point), (change_point, end)]
    return sorted(starts)
