"""Tests for replaying folders as streams: cross-file ordering, growing archives, staging, and record and time limits."""

from __future__ import annotations

import time
from itertools import chain
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds

from dewline.cli import main
from dewline.plans import streams
from dewline.schemas import ARRIVAL_ORDER, RECORD_SCHEMA, TABLE_SCHEMAS
from dewline.session import settings
from dewline.sources.files import BATCH_BYTES_SETTING, UploadFolder
from dewline.sources.replay import Replay
from dewline.sources.storage import Folder
from dewline.sources.tables import read_table
from dewline.sources.topics import FolderTopic
from dewline.streaming.alerts import score_live_events
from dewline.streaming.landing import land_distinct_events, land_panes
from dewline.streaming.runner import StreamRun
from dewline.streaming.uploads import summarise_sliding, track_sessions
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    query_reference_rows,
    to_tuples,
    write_file,
)


def override_batch_size(spark, source, num_batches):
    return settings(
        spark,
        {
            BATCH_BYTES_SETTING: str(
                Folder(spark, source.path).size() // num_batches + 1
            )
        },
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (summarise_sliding, "stream_sliding_stats"),
        (track_sessions, "stream_activity_sessions"),
    ],
)
def test_unordered_upload_files_lose_no_records_in_small_batches(
    spark, awkward_dir, tmp_path, job, name
):
    read_table(spark, awkward_dir, "sensor_readings").repartition(4).write.parquet(
        f"{tmp_path}/uploads"
    )
    source = UploadFolder(f"{tmp_path}/uploads", TABLE_SCHEMAS["sensor_readings"])
    with override_batch_size(spark, source, 4):
        assert_matches_reference_sql(
            job(StreamRun(spark, source, str(tmp_path))), name, awkward_dir
        )


@pytest.mark.parametrize("segments", [50, 400])
def test_staging_writes_one_file_per_segment_regardless_of_input_partitions(
    spark, tmp_path, segments
):
    unordered_df = spark.range(20_000, numPartitions=20).select(
        (col("id") * 7919 % 20_000).alias("msg_offset")
    )
    unordered_df.withColumn(
        "appended_at", timestamp_seconds("msg_offset")
    ).write.parquet(path := f"{tmp_path}/log")

    Replay(spark, path, RECORD_SCHEMA, ARRIVAL_ORDER, f"{tmp_path}/work").take_in(
        1 << 30, segments
    )

    staged_df = spark.read.parquet(f"{tmp_path}/work/intakes/0")
    offset_ranges = to_tuples(
        staged_df.groupBy("segment")
        .agg(F.min("msg_offset"), F.max("msg_offset"))
        .orderBy("segment")
    )
    assert len(staged_df.inputFiles()) == len(offset_ranges) == segments
    assert [first for _, first, _ in offset_ranges] == [
        0,
        *[last + 1 for _, _, last in offset_ranges[:-1]],
    ]


def test_size_limited_staging_writes_each_row_once_in_order_across_restarts(
    spark, tmp_path
):
    timestamps = [None] * 3 + [at(0.000001)] * 40 + [at(i / 7) for i in range(1, 58)]
    log = [
        (0, offset, timestamp, None, None)
        for offset, timestamp in enumerate(timestamps)
    ]
    path = write_file(tmp_path / "a log.parquet", Random(1).sample(log, len(log)))
    size = Folder(spark, path).size()

    while not Replay(
        spark, path, RECORD_SCHEMA, ARRIVAL_ORDER, f"{tmp_path}/work"
    ).take_in(size, most_bytes=size // 4 + 1):
        pass

    staged_dfs = [
        spark.read.schema(RECORD_SCHEMA).parquet(str(folder))
        for folder in sorted(tmp_path.glob("work/intakes/*"))
    ]
    offsets = [sorted(row[1] for row in to_tuples(df)) for df in staged_dfs]
    assert len(offsets) == 4 and list(chain.from_iterable(offsets)) == list(range(100))


def test_continuous_consumer_stops_at_max_records(spark, awkward_dir, tmp_path):
    log_path = f"{awkward_dir}/aggregate_log.parquet"
    main(
        [
            "consume",
            "--input",
            log_path,
            "--output",
            str(tmp_path),
            "--continuous",
            "--max-records",
            "7",
        ]
    )
    expected_head = [
        row[1:]
        for row in query_reference_rows("changelog_head", awkward_dir)
        if row[0] <= 7
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/panes"), expected_head)
    all_panes_df = land_panes(StreamRun(spark, FolderTopic(log_path), str(tmp_path)))
    assert_matches_reference_sql(all_panes_df, "consume_aggregates", awkward_dir)
