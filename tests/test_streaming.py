"""Tests for streaming jobs on scripted input: late data, state eviction, restarts, retries and time limits."""

from __future__ import annotations

import json
import time

import pytest
from pyspark.errors import StreamingQueryException

from dewline.jobs.aggregation import publish_corrections
from dewline.models.anomalies import fit_sensor_baselines
from dewline.operators.changelog import decode_panes
from dewline.operators.dedup import distinct_events
from dewline.plans import streams
from dewline.schemas import RECORD_SCHEMA, TABLE_SCHEMAS
from dewline.session import settings
from dewline.sources.files import UploadFolder
from dewline.sources.stores import CrossBatchState
from dewline.sources.topics import FolderTopic
from dewline.streaming.alerts import alert_on_heat, score_live_events
from dewline.streaming.audit import aggregate_and_list_dropped
from dewline.streaming.landing import land_distinct_events, land_records
from dewline.streaming.panes import aggregate_by_sensor_clock, publish_event_panes
from dewline.streaming.runner import Schedule, StreamRun
from dewline.streaming.serving import roll_up_rooms, track_sensors, upsert_results
from dewline.streaming.state import FAIL_ON_LOSS_SETTING, READER_LAG_SETTING
from dewline.streaming.uploads import summarise_sliding, track_sessions
from tests.support import (
    make_timed_records,
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    format_window_bound,
    query_reference_rows,
    make_event,
    create_df,
    corrupt_files,
    to_tuples,
    write_file,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append a file to a topic and return a new run on the same output, so every batch also tests a restart."""

    def append_batch(rows, schema=RECORD_SCHEMA, schedule=Schedule()):
        folder = tmp_path / "topic"
        write_file(folder / f"{len(list(folder.glob('*')))}.parquet", rows, schema)
        source = (
            FolderTopic(str(folder))
            if schema == RECORD_SCHEMA
            else UploadFolder(str(folder), schema)
        )
        return StreamRun(spark, source, str(tmp_path / "output"), schedule)

    return append_batch


def read_state_keys(run, query_name, operator_id):
    reader = run.spark.read.format("statestore").option("operatorId", operator_id)
    return reader.load(run.path(f"checkpoints/{query_name}")).select("key.*")


def fail_once_after(monkeypatch, target, method_name):
    """Patch a write method to raise once after it succeeds, simulating a crash just before the batch commits."""
    original_method = getattr(target, method_name)

    def call_then_fail(*args, **kwargs):
        original_method(*args, **kwargs)
        monkeypatch.setattr(target, method_name, original_method)
        raise OSError("lost the cluster")

    monkeypatch.setattr(target, method_name, call_then_fail)


@pytest.mark.parametrize("job", [land_distinct_events, aggregate_and_list_dropped])
def test_batch_is_not_committed_on_data_loss(spark, deliver, tmp_path, job):
    for second in (600, 601):
        job(deliver(make_timed_records((second, make_event("a", second)))))
    with pytest.raises(StreamingQueryException, match=READER_LAG_SETTING):
        job(deliver(make_timed_records((5, make_event("a")))))
    commits = [
        file
        for file in tmp_path.glob("output/checkpoints/*/commits/2")
        if "rejects" not in file.parts
    ]
    assert commits == []
    with settings(spark, {FAIL_ON_LOSS_SETTING: "false"}):
        job(deliver(make_timed_records((602, make_event("b", 602)))))


def test_events_are_scored_once_across_restart(spark, deliver):
    history = [
        (n, "s1", None, at(n), None, 20.0 + 2 * (n % 2), 50.0) for n in range(30)
    ]
    baselines = fit_sensor_baselines(
        create_df(spark, history, TABLE_SCHEMAS["sensor_readings"])
    )
    score_live_events(
        deliver(
            make_timed_records(
                (1, make_event("a", 5, 25.0)), (2, make_event("b", sensor="unknown"))
            )
        ),
        baselines,
    )
    scores_df = score_live_events(
        deliver(
            make_timed_records(
                (3, make_event("a", 5, 21.0)), (4, make_event("c", 5, 22.0))
            )
        ),
        baselines,
    )
    expected = [(1000, 16 / 1.01, True), (2000, None, None), (4000, 1 / 1.01, False)]
    assert_same_rows(scores_df.select("msg_offset", "score", "anomalous"), expected)


def test_unreached_time_limit_does_not_affect_results(spark, awkward_dir):
    result_df = streams.timed_window_stats(spark, awkward_dir)
    completed_df = result_df.where("stopped_by = 'end_of_input'").drop("stopped_by")
    assert_matches_reference_sql(completed_df, "stream_window_stats", awkward_dir)


def test_progress_metrics_count_all_records_and_track_backlog(spark, awkward_dir):
    start_time = time.monotonic()
    metrics = streams.stream_progress_metrics(spark, awkward_dir).toPandas()
    batches = metrics.groupby("batch_id").agg(
        read=("read", "sum"), backlog=("backlog_records", "sum")
    )
    assert len(batches) > 1 and set(metrics.msg_partition.dropna()) == {0, 1, 2}
    assert (
        batches.read.cumsum() + batches.backlog
        == dict(query_reference_rows("run_accounting", awkward_dir))["read"]
    ).all()
    assert batches.backlog.iloc[-1] == 0
    totals = metrics[metrics.msg_partition.isna()]
    assert (
        totals[["records_per_second", "publish_delay_s", "state_rows", "published"]] > 0
    ).all(axis=None)
    assert (
        totals.duration_s.sum()
        <= totals.publish_delay_s.sum()
        < time.monotonic() - start_time
    )


def test_closed_windows_without_expired_records_match_backfill(spark, sample_dir):
    lateness_rows = query_reference_rows("lateness_classes", sample_dir)
    excluded_windows = {
        (sensor, f"{end.isoformat()}+00:00")
        for _, _, sensor, end, _, fleet_lateness, _ in lateness_rows
        if fleet_lateness == "expired"
    }
    max_event_time = max(
        row[5] for row in query_reference_rows("valid_readings", sample_dir)
    )
    last_closed_end = format_window_bound(
        int((max_event_time - at(0)).total_seconds() // 60) * 60 - 60
    )
    closed_windows = [
        row
        for row in query_reference_rows("backfill_window_stats", sample_dir)
        if row[2] <= last_closed_end
    ]

    emitted_windows = to_tuples(streams.stream_closed_windows(spark, sample_dir))

    assert len(
        {row[:2] for row in emitted_windows} & {row[:2] for row in closed_windows}
    ) == len(emitted_windows)
    assert_same_rows(
        *[
            [row for row in rows if (row[0], row[2]) not in excluded_windows]
            for rows in (emitted_windows, closed_windows)
        ]
    )


def test_landing_deduplicates_events_across_restart(deliver):
    land_distinct_events(deliver(make_timed_records((1, make_event("a")))))
    landed_df = land_distinct_events(
        deliver(
            make_timed_records((2, make_event("a", 6, 99.0)), (61, make_event("a", 61)))
        )
    )
    assert_same_rows(
        landed_df.select("msg_offset", "temperature_c"), [(1000, 25.0), (61_000, 25.0)]
    )


def test_landing_writes_each_record_once_across_restart(deliver):
    land_records(deliver(make_timed_records((1, make_event()))))
    events_df, rejects_df = land_records(
        deliver(make_timed_records((2, make_event(seconds=86_400)), (3, None)))
    )
    assert_same_rows(
        events_df.select("msg_offset", "event_date"),
        [(1000, at(0).date()), (2000, at(86_400).date())],
    )
    assert_same_rows(rejects_df.select("msg_offset", "rule"), [(3000, "V1")])


def test_publishes_early_on_time_and_late_panes(spark, deliver):
    publish_event_panes(
        deliver(
            make_timed_records((1, make_event("a")), (2, make_event("b")), (60, None))
        )
    )
    # Even an expired record advances time past the window end and triggers the on-time pane.
    panes_df = publish_event_panes(
        deliver(make_timed_records((61, make_event("old", -600))))
    )
    assert_same_rows(
        panes_df.select("timing", "count"), [("early", 1), ("early", 2), ("on_time", 2)]
    )

    run = deliver(
        make_timed_records(
            (70, make_event("a")), (80, make_event("c")), (120, make_event("d"))
        )
    )
    non_early_panes_df = publish_event_panes(run).where("timing <> 'early'")
    assert_same_rows(
        non_early_panes_df.select("timing", "count"), [("on_time", 2), ("late", 3)]
    )
    published_df = decode_panes(FolderTopic(run.path("changelog")).read(spark)).orderBy(
        "msg_offset"
    )
    assert [row["count"] for row in published_df.collect()] == [1, 2, 2, 3]
    assert (
        CrossBatchState(spark, run.path("open_events"), "event_id string")
        .load(3)
        .isEmpty()
    )


def test_alert_state_persists_across_retry_and_restart(deliver, monkeypatch):
    def deliver_readings(*readings, start):
        return deliver(
            make_timed_records(
                *[
                    (start + n, make_event(f"e{second}", second, temperature))
                    for n, (second, temperature) in enumerate(readings)
                ]
            )
        )

    fail_once_after(monkeypatch, CrossBatchState, "save")
    with pytest.raises(StreamingQueryException):
        alert_on_heat(
            deliver_readings((1, 30.0), (2, 30.1), (3, 29.0), (99, 85.0), start=0)
        )
    alerts_df = alert_on_heat(
        deliver_readings((3, 10.0), (4, 35.0), (5, 28.9), (6, 31.0), start=10)
    )
    expected = [(1, "raised", "e2"), (2, "cleared", "e5"), (3, "raised", "e6")]
    assert_same_rows(
        alerts_df.select("change_number", "alert_state", "event_id"), expected
    )


def test_late_record_does_not_overwrite_latest_reading(deliver):
    track_sensors(
        deliver(
            make_timed_records(
                (20, make_event("new", 20, 21.0)), (19, make_event(sensor="quiet"))
            )
        )
    )
    sensor_status_df = track_sensors(
        deliver(
            make_timed_records(
                (10, make_event("tie", 20, 22.0)), (200, make_event("old", 1, 23.0))
            )
        )
    )
    expected = [("s1", 22.0, 3, False), ("quiet", 25.0, 1, True)]
    assert_same_rows(
        sensor_status_df.select("sensor_id", "temperature_c", "records", "silent"),
        expected,
    )


def make_changelog_record(offset, sensor, count, max_temperature=30.0, start=0):
    fields = {
        "sensor_id": sensor,
        "window_start": format_window_bound(start),
        "count": count,
        "max_temperature_c": max_temperature,
    }
    value = json.dumps(
        fields | {"avg_temperature_c": 20.0, "avg_humidity_pct": 50.0}
    ).encode()
    return (
        0,
        offset,
        at(offset),
        f"{sensor}|{format_window_bound(start)}".encode(),
        None if count is None else value,
    )


def test_upsert_updates_deletes_and_reinserts_rows(spark, deliver):
    rows = [
        (sensor, format_window_bound(0), None, 9, None, None, None, 1)
        for sensor in "abc"
    ]
    stored_df = create_df(spark, rows, TABLE_SCHEMAS["aggregate_store"])
    first_batch = [
        make_changelog_record(1, "a", None),
        make_changelog_record(2, "b", 5),
        (0, 3, at(3), None, b"{}"),
    ]
    second_batch = [
        make_changelog_record(4, "a", 1),
        make_changelog_record(5, "b", None),
    ]
    for batch in (first_batch, second_batch, first_batch[:2] + second_batch):
        result_df = upsert_results(run := deliver(batch), stored_df)
    assert_same_rows(
        result_df.select("sensor_id", "count", "origin"),
        [("a", 1, "log"), ("c", 9, "store")],
    )
    assert_same_rows(
        spark.read.parquet(run.path("skipped")).select("msg_offset", "msg_value"),
        [(3, b"{}")],
    )


def test_room_rollup_retracts_replaced_and_deleted_panes(spark, deliver):
    registry_df = create_df(
        spark,
        [("a", "hall", 1), ("b", "hall", 1), ("c", "lab", 1)],
        TABLE_SCHEMAS["sensor_registry"],
    )
    roll_up_rooms(
        deliver(
            [
                make_changelog_record(1, "a", 5, 40.0),
                make_changelog_record(2, "b", 2),
                make_changelog_record(3, "c", 1),
            ]
        ),
        registry_df,
    )
    rollup_df = roll_up_rooms(
        deliver(
            [
                make_changelog_record(4, "a", 1, 25.0),
                make_changelog_record(5, "c", None),
            ]
        ),
        registry_df,
    )
    rooms_df = rollup_df.select(
        "location_name", "windows", "event_count", "max_temperature_c"
    )
    assert_same_rows(rooms_df, [("hall", 2, 3, 30.0)])


def test_room_rollup_skips_dates_unaffected_by_batch(spark, deliver, tmp_path):
    registry_df = create_df(spark, [("a", "hall", 1)], TABLE_SCHEMAS["sensor_registry"])
    roll_up_rooms(deliver([make_changelog_record(1, "a", 5)]), registry_df)
    corrupt_files(tmp_path, "output/contributions/**/*.parquet")
    rollup_df = roll_up_rooms(
        deliver([make_changelog_record(2, "a", 2, start=86_400)]), registry_df
    )
    assert_same_rows(
        rollup_df.select("hour_start", "event_count"), [(at(0), 5), (at(86_400), 2)]
    )


def make_uploaded_readings(*event_and_upload_minutes):
    rows = [
        (
            event_minute,
            "s1",
            None,
            at(60 * event_minute),
            at(60 * upload_minute),
            20.0,
            None,
        )
        for event_minute, upload_minute in event_and_upload_minutes
    ]
    return rows, TABLE_SCHEMAS["sensor_readings"]


def test_late_upload_merges_two_sessions(deliver):
    assert (
        track_sessions(
            deliver(*make_uploaded_readings((0, 0), (60, 60), (91, 91)))
        ).count()
        == 3
    )
    sessions_df = track_sessions(
        deliver(*make_uploaded_readings((91, 91), (30, 100), (-5, 100)))
    )
    assert_same_rows(
        sessions_df, [("s1", at(-300), at(3600), 4), ("s1", at(5460), at(5460), 1)]
    )


def test_old_closed_sessions_are_not_rescanned(deliver, tmp_path):
    track_sessions(deliver(*make_uploaded_readings((0, 0))))
    corrupt_files(tmp_path, "output/sessions/**/*.parquet")
    track_sessions(run := deliver(*make_uploaded_readings((3000, 3000))))
    assert run.spark.read.parquet(run.path("sessions/changes/batch=1")).count() == 1


def test_sliding_windows_accept_late_data_for_one_day_then_evict_state(deliver):
    day = 24 * 60
    for batch in (
        [(0, 0), (day, day)],
        [(1, day + 1), (day + 31, day + 31)],
        [(day + 32, day + 32)],
    ):
        summaries_df = summarise_sliding(
            run := deliver(*make_uploaded_readings(*batch))
        )
    first_day_df = summaries_df.where(summaries_df.window_start <= at(0)).select(
        "window_start", "readings"
    )
    assert_same_rows(first_day_df, [(at(-900 * quarter), 2) for quarter in range(4)])
    assert min(
        to_tuples(read_state_keys(run, "sliding_stats", 0).select("window_start"))
    ) == (at(-900),)
