"""K-means clustering of sensors into climate types by mean temperature and humidity.

MLlib's k-means samples its initial centroids per partition, so its results depend on the file layout and it may
leave a cluster empty. This implementation initializes from a fixed-size histogram of the sensors, then runs Lloyd's
algorithm over all sensors using DataFrame aggregations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    hypot,
    lit,
    stddev_pop,
    struct,
    var_pop,
)

from dewline.functions.columns import record
from dewline.functions.numbers import deterministic_mean
from dewline.operators.readings import is_plausible_humidity, usable_readings
from dewline.schemas import MEASURE_COLUMNS
from dewline.sources.storage import materialize, store, write_table

_FEATURE_COLUMNS = {"temperature": "avg_temperature_c", "humidity": "avg_humidity_pct"}
_HISTOGRAM_BINS = 128
_RESTARTS = 16
_MAX_ITERATIONS = 300
# In standard deviations. Once no centroid moves more than this, no sensor is closer to another centroid by twice this.
_CONVERGENCE_TOLERANCE = 0.002


def cluster_sensors(
    readings: DataFrame, output_path: str, n_clusters: int = 5
) -> DataFrame:
    """Return each sensor's means and ``cluster_id``. Writes the ``scaling`` and standardized ``centres`` tables."""
    valid_readings = usable_readings(
        readings.filter(is_plausible_humidity()), "humidity_pct"
    )
    means = [
        deterministic_mean(measure).alias(f"avg_{measure}")
        for measure in MEASURE_COLUMNS
    ]
    sensors = materialize(valid_readings.groupBy("sensor_id").agg(*means))

    feature_stats = [
        record(
            mean=avg(column),
            deviation=stddev_pop(column),
            span=F.max(column) - F.min(column),
        ).alias(feature)
        for feature, column in _FEATURE_COLUMNS.items()
    ]
    scaling = store(sensors.agg(*feature_stats), f"{output_path}/scaling").first()
    points, bins = sensors, []
    for feature, column in _FEATURE_COLUMNS.items():
        mean, stddev, value_range = scaling[feature]
        points = points.withColumn(
            feature, (col(column) - mean) / stddev if value_range else lit(0.0)
        )
        bins.append(floor(col(column) / (value_range or 1.0) * _HISTOGRAM_BINS))

    histogram = np.array(
        sorted(
            points.groupBy(*bins).agg(count("*"), *map(avg, _FEATURE_COLUMNS)).collect()
        )
    )
    centroids = (
        _refine_centroids(points, _init_centroids(histogram, n_clusters), n_clusters)
        if histogram.size
        else np.zeros((1, 2))
    )
    table = pa.table(
        {
            "cluster_id": np.arange(len(centroids), dtype=np.int32),
            **dict(zip(_FEATURE_COLUMNS, centroids.T)),
        }
    )
    write_table(
        readings.sparkSession.createDataFrame(table).coalesce(1),
        f"{output_path}/centres",
    )
    return points.withColumn("cluster_id", _nearest_centroid(centroids)).drop(
        *_FEATURE_COLUMNS
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    candidates = [
        record(
            distance=hypot(
                col("temperature") - temperature, col("humidity") - humidity
            ),
            index=lit(index),
        )
        for index, (temperature, humidity) in enumerate(centroids.tolist())
    ]
    return array_min(array(*candidates))["index"]


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Run Lloyd's algorithm. While there are too few clusters, split the highest-inertia one at its min and max points."""
    point = struct(*_FEATURE_COLUMNS)
    for _ in range(_MAX_ITERATIONS):
        cluster_stats = points.groupBy(
            _nearest_centroid(centroids).alias("cluster")
        ).agg(
            array(*map(avg, _FEATURE_COLUMNS)).alias("centre"),
            ((var_pop("temperature") + var_pop("humidity")) * count("*")).alias(
                "scatter"
            ),
            F.min(point).alias("low"),
            F.max(point).alias("high"),
        )
        clusters = sorted(cluster_stats.collect())
        splittable = [cluster for cluster in clusters if cluster.low != cluster.high]
        if len(clusters) < n_clusters and splittable:
            to_split = max(splittable, key=lambda cluster: cluster.scatter)
            centroids = np.array(
                [cluster.centre for cluster in clusters if cluster is not to_split]
                + [to_split.low, to_split.high]
            )
            continue
        new_centroids = np.array([cluster.centre for cluster in clusters])
        if (
            new_centroids.shape == centroids.shape
            and np.linalg.norm(new_centroids - centroids, axis=1).max()
            <= _CONVERGENCE_TOLERANCE
        ):
            return centroids
        centroids = new_centroids
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} iterations")


def _init_centroids(histogram: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return the best centroids from several k-means++ runs on rows of (two bin indices, sensor count, mean point)."""
    weights = histogram[:, 2]
    bin_means = histogram[:, 3:].round(9)
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((bin_means[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = bin_means[:0]
        sampling_weights = weights
        while len(centroids) < n_clusters and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    bin_means[
                        rng.choice(
                            len(bin_means), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            previous_centroids = centroids
            member_weights = weights * (labels == np.unique(labels)[:, None])
            centroids = (
                member_weights @ bin_means / member_weights.sum(axis=1, keepdims=True)
            )
            if np.array_equal(centroids, previous_centroids):
                break
        return centroids

    best_centroids = min(
        (run_kmeans() for _ in range(_RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
    return best_centroids[np.lexsort(best_centroids.T[::-1])]
