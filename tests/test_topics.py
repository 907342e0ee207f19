"""Tests for folder topics across multiple runs: appends, reruns, rekeying and retention."""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from datetime import UTC

import pytest
from pyspark.sql.functions import col, lit

from dewline.cli import main
from dewline.jobs.aggregation import backfill, publish_corrections
from dewline.jobs.quarantine import recover
from dewline.jobs.retention import WindowArchive
from dewline.operators.changelog import get_current_results
from dewline.plans import changelog
from dewline.sources.tables import read_table
from dewline.sources.topics import Batch, Encoding, FolderTopic
from tests.support import (
    make_timed_records,
    assert_same_rows,
    at,
    format_window_bound,
    query_reference_rows,
    make_event,
    create_df,
    to_tuples,
    write_file,
)
from tests.test_publishing import expected_events


def make_late_event_runner(job, **overrides):
    def run(spark, sensor, output, topic):
        late_events = [
            (900 + second, make_event("a", second, sensor=sensor, **overrides))
            for second in (5, 65)
        ]
        job(create_df(spark, make_timed_records(*late_events)), output, topic)

    return run


def test_publish_supports_batch_sizes_in_the_trillions(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    df = spark.range(100).select(col("id").cast("string").alias("text"), "id")
    for name in ("first", "second"):
        topic.publish(
            df,
            Encoding(lit("key"), col("text"), lit(at(0))),
            Batch(name, 10**13),
            ["id"],
        )
    assert [int(row[-1]) for row in sorted(to_tuples(topic.read(spark)))] == [
        *range(100)
    ] * 2


def test_incremental_publish_preserves_per_sensor_order(spark, sample_dir):
    first_cutoff, second_cutoff = (
        f"{cutoff:%Y-%m-%dT%H:%M:%S}" for cutoff in changelog.UPLOAD_CUTOFFS
    )
    events = expected_events(read_table(spark, sample_dir, "sensor_readings"))
    counts_by_sensor = Counter()
    expected = []
    for event_number in sorted(
        events,
        key=lambda n: (events[n][3] >= first_cutoff, events[n][3] >= second_cutoff, n),
    ):
        event_id, sensor, event_time, upload_time, _, _, *values = events[event_number]
        counts_by_sensor[sensor] += 1
        expected.append(
            (
                event_id,
                sensor,
                counts_by_sensor[sensor],
                event_time,
                upload_time,
                *values,
            )
        )

    published_rows = to_tuples(changelog.incremental_publish(spark, sample_dir))

    assert_same_rows([row[:-2] for row in published_rows], expected, tolerance=0)
    assert len({row[-2:] for row in published_rows}) == len(published_rows)
    assert len({(row[1], row[-2]) for row in published_rows}) == len(
        counts_by_sensor
    ) and {row[-2] for row in published_rows} == {0, 1, 2}


def test_rekeying_preserves_payloads_and_arrival_order(spark, sample_dir, tiny_slices):
    source_records = {
        row[:2]: row for row in to_tuples(read_table(spark, sample_dir, "event_log"))
    }
    counts_by_sensor, expected = Counter(), []
    for row in sorted(
        query_reference_rows("valid_readings", sample_dir),
        key=lambda row: (source_records[row[:2]][2], row[:2]),
    ):
        sensor, (*_, key, value) = row[3], source_records[row[:2]]
        counts_by_sensor[sensor] += 1
        expected.append(
            (
                *row[:2],
                sensor,
                counts_by_sensor[sensor],
                key != sensor.encode(),
                hashlib.sha256(value).hexdigest(),
            )
        )

    rekeyed_rows = to_tuples(changelog.rekey_event_topic(spark, sample_dir))

    assert_same_rows([row[:-2] for row in rekeyed_rows], expected)
    assert len({(row[2], row[-2]) for row in rekeyed_rows}) == len(
        counts_by_sensor
    ) and {row[-2] for row in rekeyed_rows} == {0, 1, 2}


def test_retention_recovers_from_failure_between_archive_and_delete(
    spark, tmp_path, monkeypatch
):
    def encode_pane(window_end):
        return json.dumps({"window_end": window_end, "count": 1}).encode()

    log = [
        (7, 1, at(61), b"at the cut", encode_pane(format_window_bound(60))),
        (2, 2, at(30), b"later", encode_pane(format_window_bound(120))),
        (3, 3, at(60), b"unsound end", encode_pane("soon")),
        (3, 4, at(10), b"deleted", encode_pane(format_window_bound(0))),
        (3, 5, at(11), b"deleted", None),
    ]
    write_file(tmp_path / "log" / "old.parquet", log)
    topic = FolderTopic(f"{tmp_path}/log")
    archive = WindowArchive(spark, f"{tmp_path}/archive")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(FolderTopic, "publish", None)
        archive.retire(topic, at(60).replace(tzinfo=UTC))
    assert archive.results().count() == 2 and topic.read(spark).count() == len(log)

    for _ in range(2):
        main(
            [
                "retire",
                "--input",
                topic.path,
                "--output",
                str(tmp_path),
                "--at",
                format_window_bound(60),
            ]
        )
    tombstones_df = (
        topic.read(spark)
        .filter("msg_offset > 5")
        .select("msg_partition", "msg_key", "msg_value")
    )
    assert_same_rows(
        tombstones_df, [(7, b"at the cut", None), (3, b"unsound end", None)]
    )
    assert_same_rows(
        get_current_results(topic.read(spark)).select("changelog_key"), [("later",)]
    )

    archive.retire(topic, at(120).replace(tzinfo=UTC))
    archived_df = spark.read.parquet(f"{tmp_path}/archive").select("changelog_key")
    assert_same_rows(archived_df, [("at the cut",), ("unsound end",), ("later",)])
