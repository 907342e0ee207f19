from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import isnull, lit

from dewline.sources.files import read_files
from dewline.sources.storage import OwnedFolder, materialize, store
from dewline.sources.stores import (
    BatchTable,
    CrossBatchState,
    KeyedTable,
    build_pruning_filter,
)
from dewline.sources.topics import FolderTopic
from dewline.streaming.landing import land_panes
from dewline.streaming.runner import StreamRun
from tests.support import assert_same_rows, at, create_df, write_file

KEY_VALUE_SCHEMA = "key string, value int"


def test_batch_table_overwrites_retried_batch_and_ignores_uncommitted_batch(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    table.append(create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), 0)
    table.append(create_df(spark, [("a", 2)], KEY_VALUE_SCHEMA), 0)
    write_file(
        tmp_path / "batch=1" / "half-written.parquet", [("b", 3)], KEY_VALUE_SCHEMA
    )
    assert_same_rows(table.read(), [("a", 2)])


def test_keyed_table_reads_are_consistent_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=2
    )
    batches = [
        {"a": 1, "b": 1, None: 1},
        {"a": None, "c": 2},
        {"b": None, None: 3},
        {},
        {"a": 5, "z": None},
    ]
    expected = {}
    for batch_id, changes in [*enumerate(batches), (4, batches[4])]:
        table.upsert(
            create_df(spark, changes.items(), KEY_VALUE_SCHEMA),
            batch_id,
            delete_if=isnull("value"),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_same_rows(table.read(), expected.items())
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }
    assert_same_rows(table.read(before=2), [("b", 1), ("c", 2), (None, 1)])


def test_retried_batch_loads_same_initial_state(spark, tmp_path):
    state = CrossBatchState(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_id in (0, 0, 1, 2, 2):
        state.save(
            state.load(batch_id).union(
                create_df(spark, [("a", batch_id)], KEY_VALUE_SCHEMA)
            ),
            batch_id,
        )
    assert_same_rows(state.load(3), [("a", 0), ("a", 1), ("a", 2)])
    assert sorted(entry.name for entry in tmp_path.iterdir()) == ["batch=0", "batch=1"]


def test_overwriting_table_backs_up_existing_files(spark, tmp_path):
    write_file(tmp_path / "table" / "theirs.parquet", [("old", 1)], KEY_VALUE_SCHEMA)
    assert_same_rows(
        store(create_df(spark, [("new", 2)], KEY_VALUE_SCHEMA), f"{tmp_path}/table"),
        [("new", 2)],
    )
    (backup_path,) = tmp_path.glob("_replaced/*/table")
    assert_same_rows(spark.read.parquet(str(backup_path)), [("old", 1)])
    assert_same_rows(read_files(spark, str(tmp_path), KEY_VALUE_SCHEMA), [("new", 2)])


@pytest.mark.parametrize(("wanted", "kept"), [(0, 0), (3, 3), (300, 300), (5000, 9999)])
def test_pruning_filter_retains_all_changed_values(spark, wanted, kept):
    timestamps = [(at(3600 * hour),) for hour in range(11_000)]
    stored_df = create_df(spark, timestamps, "t timestamp")
    changed_df = create_df(spark, timestamps[::2][:wanted], "t timestamp")
    assert stored_df.filter(build_pruning_filter(changed_df, "t")).count() == kept


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_partitioned_archive_preserves_partition_column(spark, tmp_path):
    records_df = create_df(
        spark, [(3, 1, at(0), None, b"{}"), (4, 1, at(1), None, None)]
    )
    records_df.withColumn("day", lit("x")).write.partitionBy(
        "day", "msg_partition"
    ).parquet(f"{tmp_path}/log.parquet")
    topic = FolderTopic(f"{tmp_path}/log.parquet")
    assert_same_rows(topic.read(spark), records_df)
    landed_df = land_panes(StreamRun(spark, topic, f"{tmp_path}/output"))
    assert_same_rows(
        landed_df.select("msg_partition", "status"), [(3, "ok"), (4, "deleted")]
    )
