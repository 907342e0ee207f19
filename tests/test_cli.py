from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from dewline.cli import main
from dewline.sources.topics import KafkaTopic
from tests.support import assert_matches_reference_sql, create_df


def test_query_writes_to_directory_named_after_query(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "--name",
            "merge_partials",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert_matches_reference_sql(
        spark.read.parquet(f"{tmp_path}/merge_partials"), "merge_partials", awkward_dir
    )


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("temperature_forecast", ["model", "errors"]),
        ("sensor_fault_classifier", ["model", "accuracy"]),
        ("sensor_climate_clusters", ["centres", "scaling"]),
        ("humidity_imputation", ["humidity_lines"]),
        ("approx_active_counts", ["minute_sketches"]),
    ],
)
def test_models_are_saved_to_output_dir_and_readable_without_spark(
    spark, sample_dir, tmp_path, name, tables
):
    main(["query", "--name", name, "--input", sample_dir, "--output", str(tmp_path)])
    assert all(
        pq.read_table(tmp_path / "models" / name / table).num_rows for table in tables
    )


def test_broker_options_are_passed_to_kafka_connector(spark, tmp_path, monkeypatch):
    captured_options = {}

    def fake_read(topic, spark):
        captured_options.update(topic.read_options())
        return create_df(spark, [])

    monkeypatch.setattr(KafkaTopic, "read", fake_read)
    options = [
        "--broker-option",
        "maxOffsetsPerTrigger=5",
        "--broker-option",
        "kafka.client.id=a=b",
    ]
    main(
        [
            "quarantine",
            "--input",
            "kafka://a:9092/events",
            "--output",
            str(tmp_path),
            *options,
        ]
    )
    assert {
        "maxOffsetsPerTrigger": "5",
        "kafka.client.id": "a=b",
    }.items() <= captured_options.items()


def test_curate_rerun_does_not_duplicate_or_drop_readings(spark, awkward_dir, tmp_path):
    readings_path, inspections_path = (
        f"{awkward_dir}/sensor_{name}.parquet" for name in ("readings", "inspections")
    )
    for _ in range(2):
        main(
            [
                "curate",
                "--input",
                readings_path,
                "--inspections",
                inspections_path,
                "--output",
                str(tmp_path),
            ]
        )
    row_counts = [
        spark.read.parquet(f"{tmp_path}/{table}").count()
        for table in ("good_readings", "set_aside")
    ]
    assert (
        all(row_counts)
        and sum(row_counts) == spark.read.parquet(readings_path).distinct().count()
    )


def test_compaction_rejects_overwriting_input(spark, awkward_dir, tmp_path):
    main(
        [
            "compact",
            "--input",
            f"{awkward_dir}/aggregate_log.parquet",
            "--output",
            str(tmp_path),
        ]
    )
    with pytest.raises(SystemExit, match="its own input"):
        main(
            [
                "compact",
                "--input",
                f"file://{tmp_path}/compacted/",
                "--output",
                str(tmp_path),
            ]
        )
    assert not spark.read.parquet(f"{tmp_path}/compacted").isEmpty()


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--name", "nothing", "--input", "in", "--output", "out"])
    assert "invalid choice" in capsys.readouterr().err
