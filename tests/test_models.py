"""Test models against brute-force references, their expected invariants and held-out data."""

from __future__ import annotations

from collections import defaultdict
from contextlib import contextmanager
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, isnotnull, lit, when

from dewline.models.bias import fit_biases
from dewline.models.climates import cluster_sensors
from dewline.models.faults import classify_inspections
from dewline.models.forecast import build_forecast_features, forecast_temperatures
from dewline.models.levels import segment_by_level_shifts
from dewline.models.linear import LinearModel
from dewline.models.zones import (
    climate_zones,
    compute_pairwise_correlations,
    summarize_partners,
)
from dewline.operators.smoothing import smooth
from dewline.plans import learning
from dewline.plans.learning import TRAINING_CUTOFF
from dewline.schemas import TABLE_SCHEMAS
from dewline.sources.storage import Folder, scratch_path, staged
from dewline.sources.tables import read_table
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    query_reference_rows,
    query_reference_pandas_df,
    create_df,
    to_tuples,
)


def create_readings_df(spark, rows):
    """Create a readings DataFrame from (room, sensor, hour, temperature) tuples."""
    reading_rows = [
        (reading_id, sensor, room, at(3600 * hour), None, float(temperature), 50.0)
        for reading_id, (room, sensor, hour, temperature) in enumerate(rows)
    ]
    return create_df(spark, reading_rows, TABLE_SCHEMAS["sensor_readings"])


def make_hourly_rows(series, room="lab"):
    return [
        (room, sensor, hour, value)
        for sensor, values in series.items()
        for hour, value in enumerate(values)
    ]


def test_smoothing_matches_recurrence_across_slices_and_long_gaps(spark, tiny_slices):
    rng = np.random.default_rng(1)
    hours = np.cumsum(
        rng.choice([1 / 3600, 0.25, 3, 70, 9000], 600, p=[0.5, 0.3, 0.15, 0.04, 0.01])
    )
    values = rng.uniform(-50, 80, 600)
    expected = [values[0]]
    for gap, value in zip(np.diff(hours), values[1:]):
        expected.append(0.25**gap * expected[-1] + (1 - 0.25**gap) * value)
    smoothed_df = smooth(
        create_readings_df(
            spark, [("lab", "s1", *point) for point in zip(hours, values)]
        )
    )
    np.testing.assert_allclose(
        smoothed_df.orderBy("event_time").toPandas().smoothed_c, expected, atol=1e-6
    )


def reference_biases(hourly_means):
    """Jointly fit room-hour levels and sensor biases by least squares, with an L2 penalty on the biases."""
    sensor_dummies = pd.get_dummies(hourly_means.sensor_id, dtype=float)
    room_hour_dummies = pd.get_dummies(
        hourly_means.groupby(["location_name", "hour_start"]).ngroup(), dtype=float
    )
    design_matrix = np.hstack([sensor_dummies, room_hour_dummies])
    num_sensors = sensor_dummies.shape[1]
    targets = np.concatenate([hourly_means.mean_c, np.zeros(num_sensors)])
    solution = np.linalg.lstsq(
        np.vstack([design_matrix, np.eye(num_sensors, design_matrix.shape[1])]), targets
    )[0]
    return [
        (sensor, int(sensor_dummies[sensor].sum()), float(bias))
        for sensor, bias in zip(sensor_dummies.columns, solution)
    ]


def test_bias_fit_matches_reference_on_sample_data(spark, sample_dir):
    expected = reference_biases(
        query_reference_pandas_df("room_hourly_means", sample_dir)
    )
    assert_same_rows(
        learning.sensor_bias_fit(spark, sample_dir), expected, tolerance=1e-4
    )


def test_bias_fit_handles_rooms_linked_by_relocated_sensor(spark):
    rows = [
        *make_hourly_rows({"a": [20, 21, 25], "moved": [22, 23.5]}, "hall"),
        *make_hourly_rows({"b": [4, 4, 5], "moved": [3, 3.25, 3]}, "cellar"),
        *make_hourly_rows({"c": [30], "d": [31]}, "attic"),
        *make_hourly_rows({"alone": [9, 10]}, "shed"),
    ]
    expected = reference_biases(
        pd.DataFrame(
            rows, columns=["location_name", "sensor_id", "hour_start", "mean_c"]
        )
    )
    scratch_dir = Folder(spark, scratch_path(spark, "probe").rpartition("/")[0])
    initial_table_count = len(scratch_dir.names("*"))
    assert_same_rows(
        fit_biases(create_readings_df(spark, rows)), expected, tolerance=1e-4
    )
    assert len(scratch_dir.names("*")) == initial_table_count + 1
    with pytest.raises(ArithmeticError):
        fit_biases(create_readings_df(spark, rows), max_steps=1)


def test_bias_fit_stages_daily_rows_and_preserves_hourly_resolution(spark, monkeypatch):
    rng = np.random.default_rng(2)
    hours = [*range(-13, 59), -500_000, -500_001]
    rows = [
        (room, sensor, hour, round(rng.normal(20 + offset + hour % 7), 1))
        for room, sensors in {"hall": "abc", "cellar": "cd"}.items()
        for offset, sensor in enumerate(sensors)
        for hour in hours
        if hour < -13 or rng.random() < 0.7
    ]
    staged_row_counts = []

    @contextmanager
    def stage_and_count(df):
        with staged(df) as staged_df:
            staged_row_counts.append(staged_df.count())
            yield staged_df

    monkeypatch.setattr("dewline.models.bias.staged", stage_and_count)
    expected = reference_biases(
        pd.DataFrame(
            rows, columns=["location_name", "sensor_id", "hour_start", "mean_c"]
        )
    )
    assert_same_rows(
        fit_biases(create_readings_df(spark, rows)), expected, tolerance=1e-4
    )
    assert max(staged_row_counts) == len(
        {(room, sensor, at(3600 * hour).date()) for room, sensor, hour, _ in rows}
    )


def reference_segments(values):
    candidate_splits = range(24, len(values) - 23)
    costs = [
        values[:split].var() * split + values[split:].var() * (len(values) - split)
        for split in candidate_splits
    ]
    split = next(
        (
            split
            for split, cost in zip(candidate_splits, costs)
            if cost <= min(costs) + 1e-9
        ),
        None,
    )
    if (
        split is None
        or round(abs(values[:split].mean() - values[split:].mean()), 6) <= 1
    ):
        return [values]
    return reference_segments(values[:split]) + reference_segments(values[split:])


def test_level_shift_segments_match_brute_force(spark):
    rng = np.random.default_rng(4)
    series = {
        "single": [20],
        "too short": [0] * 24 + [9] * 23,
        "exactly one degree": [20.1] * 30 + [21.1] * 30,
        "tied cuts": [0] * 24 + [5] * 5 + [10] * 24,
        **{
            f"noisy {n}": np.repeat(rng.normal(20, 3, 6), 35) + rng.normal(0, 1, 210)
            for n in range(5)
        },
    }
    expected = []
    for sensor, values in series.items():
        hour = 0
        for segment in reference_segments(np.array(values, float)):
            expected.append(
                (
                    sensor,
                    at(3600 * hour),
                    at(3600 * (hour + len(segment) - 1)),
                    len(segment),
                    float(segment.mean()),
                )
            )
            hour += len(segment)
    invalid_rows = [
        ("lab", "single", 1, 85),
        ("lab", "single", 2, np.nan),
        ("lab", None, 0, 20),
    ]
    assert_same_rows(
        segment_by_level_shifts(
            create_readings_df(spark, make_hourly_rows(series) + invalid_rows)
        ),
        expected,
    )


@pytest.mark.parametrize("block_sensors", [2, 512])
def test_most_and_least_correlated_partners_match_brute_force(
    spark, sample_dir, block_sensors
):
    partners_by_sensor = defaultdict(list)
    for room, sensor_a, sensor_b, _, correlation in query_reference_rows(
        "sensor_pair_correlation", sample_dir
    ):
        for sensor, partner in (
            ((sensor_a, sensor_b), (sensor_b, sensor_a))
            if correlation is not None
            else ()
        ):
            partners_by_sensor[room, sensor].append((partner, round(correlation, 9)))
    expected = [
        (
            *key,
            len(partners),
            *max(sorted(partners), key=lambda pair: pair[1]),
            *min(sorted(partners), key=lambda pair: pair[1]),
        )
        for key, partners in partners_by_sensor.items()
    ]
    actual_df = summarize_partners(
        read_table(spark, sample_dir, "sensor_readings"), block_sensors=block_sensors
    )
    assert_same_rows(actual_df, expected, tolerance=1e-8)


def test_small_block_size_preserves_correlations_and_zones(spark, sample_dir):
    readings = read_table(spark, sample_dir, "sensor_readings")
    assert_matches_reference_sql(
        compute_pairwise_correlations(readings, block_sensors=2),
        "sensor_pair_correlation",
        sample_dir,
    )
    assert_matches_reference_sql(
        climate_zones(readings, block_sensors=2), "climate_zones", sample_dir
    )


def test_small_time_chunks_preserve_correlations(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("dewline.models.zones._HOURS_AT_ONCE", 7)
    correlations = compute_pairwise_correlations(
        read_table(spark, sample_dir, "sensor_readings")
    )
    assert_matches_reference_sql(correlations, "sensor_pair_correlation", sample_dir)


def test_zone_includes_transitively_connected_sensors(spark):
    angles = np.arange(24) * 2 * np.pi / 24
    series = {
        sensor: 20 + np.sin(angles + 0.35 * step)
        for step, sensor in enumerate("gcahebfd")
    }
    zones = climate_zones(
        create_readings_df(
            spark,
            make_hourly_rows(series | {"flat": [20] * 24, "brief": series["a"][:23]}),
        )
    )
    expected = [(sensor, "a", 8) for sensor in series] + [
        ("flat", "flat", 1),
        ("brief", "brief", 1),
    ]
    assert_same_rows(zones.drop("location_name"), expected)


def test_climate_clusters_are_compact_converged_and_deterministic(
    spark, sample_dir, tmp_path
):
    sensors = learning.sensor_climate_clusters(spark, sample_dir).toPandas()
    means = sensors[["avg_temperature_c", "avg_humidity_pct"]]
    points = (means - means.mean()) / means.std(ddof=0)
    centroids = points.groupby(sensors.cluster_id).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(points)), sensors.cluster_id]

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() <= 0.2 * (points.to_numpy() ** 2).sum()
    rerun_df = cluster_sensors(
        read_table(spark, sample_dir, "sensor_readings").repartition(5), str(tmp_path)
    )
    assert_same_rows(rerun_df, sensors.itertuples(index=False), tolerance=0)
    saved_centroids = (
        spark.read.parquet(f"{tmp_path}/centres").toPandas().set_index("cluster_id")
    )
    np.testing.assert_allclose(saved_centroids, centroids, atol=0.01)


@pytest.mark.parametrize(
    ("temperatures", "clusters"),
    [([21.3] * 3, 1), ([1, 1, 2, 30], 3), ([0, 0.001, 0.002, 0.003, 0.004, 80], 5)],
)
def test_clustering_maximizes_nonempty_clusters_on_degenerate_input(
    spark, tmp_path, temperatures, clusters
):
    readings = create_readings_df(
        spark,
        make_hourly_rows(
            {f"s{n}": [value] * (n + 1) for n, value in enumerate(temperatures)}
        ),
    )
    assert set(cluster_sensors(readings, str(tmp_path)).toPandas().cluster_id) == set(
        range(clusters)
    )


def test_forecast_beats_persistence_baseline_without_data_leakage(
    spark, sample_dir, tmp_path
):
    forecasts = learning.temperature_forecast(spark, sample_dir)
    forecasts_pdf = forecasts.toPandas()
    assert len(forecasts_pdf) >= 500 and np.isfinite(forecasts_pdf.forecast_c).all()
    assert (forecasts_pdf.forecast_c - forecasts_pdf.actual_c).abs().mean() <= 0.95 * (
        forecasts_pdf.previous_c - forecasts_pdf.actual_c
    ).abs().mean()

    clean_pdf = query_reference_pandas_df("usable_readings", sample_dir)
    means = (
        clean_pdf.groupby(["sensor_id", clean_pdf.event_time.dt.floor("h")])
        .temperature_c.mean()
        .to_dict()
    )
    expected = [
        (sensor, hour.to_pydatetime(), means[sensor, hour - timedelta(hours=1)], mean)
        for (sensor, hour), mean in means.items()
        if hour >= TRAINING_CUTOFF.replace(tzinfo=None)
        and (sensor, hour - timedelta(hours=1)) in means
    ]
    assert_same_rows(forecasts.drop("forecast_c"), expected)

    noon = TRAINING_CUTOFF + timedelta(hours=12)
    scale_factor = when(
        (col("event_time") >= noon) & col("temperature_c").between(-50, 80), 0.5
    ).otherwise(1)
    readings = read_table(spark, sample_dir, "sensor_readings")
    perturbed_df = readings.withColumn(
        "temperature_c", col("temperature_c") * scale_factor
    )
    rerun_df = forecast_temperatures(
        perturbed_df.repartition(5), str(tmp_path), TRAINING_CUTOFF
    )
    assert_same_rows(
        *[
            df.where(col("hour_start") <= noon).drop("actual_c")
            for df in (rerun_df, forecasts)
        ],
        0,
    )

    saved_model = LinearModel.load(spark, f"{tmp_path}/model")
    rescored_df = build_forecast_features(perturbed_df).withColumn(
        "forecast_c", col("previous_c") + saved_model.score()
    )
    assert_same_rows(
        rescored_df.where(col("hour_start") >= TRAINING_CUTOFF).select(
            *rerun_df.columns
        ),
        rerun_df,
    )
    assert spark.read.parquet(f"{tmp_path}/errors").first().forecasts == len(
        forecasts_pdf
    )


def test_forecast_falls_back_to_previous_hour_without_training_data(spark, tmp_path):
    readings = create_readings_df(
        spark, [*make_hourly_rows({"s1": [20, 21, np.nan, 23]}), ("lab", None, 1, 5)]
    )
    assert to_tuples(
        forecast_temperatures(readings, str(tmp_path), TRAINING_CUTOFF)
    ) == [("s1", at(3600), 20.0, 21.0, 20.0)]


def test_fault_classifier_meets_holdout_auc_without_data_leakage(
    spark, sample_dir, tmp_path
):
    def compute_roc_auc(predictions):
        positive_scores, negative_scores = (
            predictions.fault_probability[predictions.faulty.eq(label)].to_numpy()
            for label in (True, False)
        )
        return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2

    scored_pdf = (
        learning.sensor_fault_classifier(spark, sample_dir)
        .toPandas()
        .set_index("inspection_id")
    )
    assert scored_pdf.fault_probability.between(0, 1).all()
    assert compute_roc_auc(scored_pdf) >= 0.8

    noon = TRAINING_CUTOFF + timedelta(hours=12, minutes=30)
    inspections, readings = (
        read_table(spark, sample_dir, name)
        for name in ("sensor_inspections", "sensor_readings")
    )
    is_holdout = col("inspected_at") >= TRAINING_CUTOFF
    assert (
        len(scored_pdf)
        == inspections.where(is_holdout & isnotnull("sensor_id")).count()
    )
    perturbed_df = inspections.withColumns(
        {"faulty": col("faulty") != is_holdout, "reference_temperature_c": lit(0.0)}
    )
    rerun_scores = classify_inspections(
        perturbed_df,
        readings.where(col("event_time") <= noon),
        str(tmp_path),
        TRAINING_CUTOFF,
    )
    rerun_scores = rerun_scores.toPandas().set_index("inspection_id")
    morning_ids = [
        row.inspection_id
        for row in inspections.where(col("inspected_at") <= noon).collect()
    ]
    assert (
        rerun_scores.fault_probability.filter(morning_ids).to_dict()
        == scored_pdf.fault_probability.filter(morning_ids).to_dict()
    )
    assert spark.read.parquet(
        f"{tmp_path}/accuracy"
    ).first().area_under_roc == pytest.approx(compute_roc_auc(rerun_scores))


def test_fault_classifier_predicts_base_rate_with_no_readings_and_single_class(
    spark, tmp_path
):
    before_cutoff = TRAINING_CUTOFF - timedelta(days=1)
    rows = [
        (1, "s1", before_cutoff, None, False),
        (2, "s1", before_cutoff, None, None),
        (3, "s2", at(0), None, None),
        (4, None, at(0), None, True),
    ]
    inspections = create_df(spark, rows, TABLE_SCHEMAS["sensor_inspections"])
    scored_df = classify_inspections(
        inspections, create_readings_df(spark, []), str(tmp_path), TRAINING_CUTOFF
    )
    assert_same_rows(scored_df, [(3, "s2", None, 1 / 3)])
