"""Edge case tests for queries, using small inline datasets and hand-calculated expected results."""

from __future__ import annotations

import json
import math

import pytest

from dewline.plans.catalog import named_queries
from dewline.schemas import TABLE_SCHEMAS
from tests.support import (
    make_timed_records,
    assert_same_rows,
    at,
    format_window_bound,
    make_event,
    write_file,
)

WINDOW_KEY = f"s1|{format_window_bound(0)}"


@pytest.fixture
def query(spark, tmp_path):
    """Run a named query on the given tables."""

    def run(name, *args, **tables):
        for table, rows in tables.items():
            write_file(tmp_path / f"{table}.parquet", rows, TABLE_SCHEMAS[table])
        return named_queries()[name](spark, str(tmp_path), *args)

    return run


def make_changelog_record(offset, count=1, key=WINDOW_KEY, **overrides):
    """Build a changelog record whose offset is also its append time in seconds. Pass count=None for a tombstone."""
    fields = {
        "sensor_id": "s1",
        "window_start": format_window_bound(0),
        "window_end": format_window_bound(60),
        "count": count,
    }
    fields |= {
        "avg_temperature_c": 20.0,
        "max_temperature_c": 21.0,
        "avg_humidity_pct": 50.0,
        "schema_version": 1,
    }
    return (
        0,
        offset,
        at(offset),
        key and key.encode(),
        count and json.dumps(fields | overrides).encode(),
    )


def make_readings(*points, sensor="s1", first_id=0):
    """Build readings from (minute, temperature) tuples, optionally extended with humidity and room."""
    padded_points = [(*point, *(50.0, "lab")[len(point) - 2 :]) for point in points]
    return [
        (
            reading_id,
            sensor,
            room,
            at(60 * minute),
            at(60 * minute),
            temperature,
            humidity,
        )
        for reading_id, (minute, temperature, humidity, room) in enumerate(
            padded_points, first_id
        )
    ]


def test_duplicate_audit(query):
    duplicates = [
        (1, make_event("a", 5, math.nan)),
        (2, make_event("a", 5, "nan")),
        (900, make_event("a", 6, math.nan)),
    ]
    result_df = query(
        "duplicate_audit",
        event_log=make_timed_records(
            *duplicates, (3, make_event("a", 60)), (4, make_event("A"))
        ),
    )
    assert_same_rows(
        result_df,
        [
            (0, 2000, "s1", at(0), "a", 2, 0, 1000, 1_000_000, False),
            (0, 900_000, "s1", at(0), "a", 3, 0, 1000, 899_000_000, True),
        ],
    )


def test_accumulating_panes(query):
    events = [
        make_event("b", 50, 25.0),
        make_event("a", 1, 25.25),
        make_event("b", 2, 99.0),
        make_event("c", 9, "nan"),
    ]
    panes_df = query(
        "accumulating_panes", event_log=make_timed_records(*enumerate(events))
    )
    result_df = panes_df.select(
        "event_id", "count", "avg_temperature_c", "max_temperature_c"
    )
    assert_same_rows(
        result_df,
        [("b", 1, 25.0, 25.0), ("a", 2, 25.12, 25.25), ("c", 3, math.nan, math.nan)],
    )


def test_merge_partials(query):
    first_partial, second_partial = (
        (partial_id, "s1", at(0), 2, 5.35, 3.0, 100.0) for partial_id in (1, 2)
    )
    empty_partials = [
        (3, "s1", at(59), 0, 0.0, None, 0.0),
        (4, "s1", at(60), 0, 0.0, None, 0.0),
    ]
    assert_same_rows(
        query(
            "merge_partials",
            window_partials=[
                first_partial,
                first_partial,
                second_partial,
                *empty_partials,
            ],
        ),
        [
            (
                "s1",
                format_window_bound(0),
                format_window_bound(60),
                4,
                2.67,
                3.0,
                50.0,
                1,
            ),
            (
                "s1",
                format_window_bound(60),
                format_window_bound(120),
                0,
                None,
                None,
                None,
                1,
            ),
        ],
    )


def test_hour_day_rollup(query):
    rows = [
        (0, 1, 10.0),
        (0, 3, 90.0),
        (3540, 4, math.nan),
        (3600, 1, 50.0),
        (60, 0, 0.0),
    ]
    partials = [
        (n, "s1", at(second), count, total, 60.0 + n, 0.0)
        for n, (second, count, total) in enumerate(rows)
    ]
    result_df = query("hour_day_rollup", window_partials=partials + partials[:1]).drop(
        "sensor_id", "avg_humidity_pct"
    )
    expected = [("hour", at(0), 1, 4, 25.0, 61.0), ("hour", at(3600), 1, 1, 50.0, 63.0)]
    assert_same_rows(result_df, [*expected, ("day", at(-13 * 3600), 2, 5, 30.0, 63.0)])


def test_lateness_classes(query):
    log = make_timed_records(
        (1, make_event(seconds=9000, schema_version=2)),
        (59.999, make_event(seconds=60)),
        (60, make_event(seconds=5)),
        (61, make_event(seconds=120, sensor="fast")),
        (119.999, make_event(seconds=5)),
        (120, make_event(seconds=5, sensor="slow")),
    )
    assert_same_rows(
        query("lateness_classes", event_log=log).drop(
            "msg_partition", "sensor_id", "window_end"
        ),
        [
            (59_999, "on_time", "on_time", "on_time"),
            (60_000, "late", "late", "late"),
            (61_000, "on_time", "on_time", "on_time"),
            (119_999, "late", "expired", "late"),
            (120_000, "expired", "expired", "on_time"),
        ],
    )


def test_event_id_reuse(query):
    events = [
        make_event(" ", 5),
        make_event(" ", 6),
        make_event(" ", 65),
        make_event(" ", 7, sensor="s2"),
        make_event("x", 5),
        make_event("x", 59),
    ]
    assert_same_rows(
        query("event_id_reuse", event_log=make_timed_records(*enumerate(events))),
        [(" ", 3, 2, 2, at(5), at(65))],
    )


def test_sensor_feed_quality(query):
    valid_records = make_timed_records(
        (59.999, make_event("a")),
        (60, make_event("b")),
        (61, make_event("a")),
        (120, make_event("a")),
    )
    invalid_records = make_timed_records((1, make_event(schema_version=2)), (2, b"[]"))
    invalid_records += [(1, 0, at(0), b"\xff", None), (1, 1, at(0), None, None)]
    result_df = query("sensor_feed_quality", event_log=valid_records + invalid_records)
    assert_same_rows(
        result_df, [("s1", 6, 2, 1, 1, 1, 1, "V3"), (None, 2, 2, 0, 0, 0, 0, "V1")]
    )


def test_live_state_sizes(query):
    log = make_timed_records(
        (5, make_event("a")),
        (6, make_event("a")),
        (70, make_event("b")),
        (71, make_event("c", 70)),
        (120, make_event("expired")),
    )
    result_df = query("live_state_sizes", event_log=log)
    assert_same_rows(
        result_df, [(at(0), 1, 1), (at(60), 2, 3), (at(120), 1, 1), (at(180), 0, 0)]
    )


def test_sensor_send_rates(query):
    send_times = {"five devices": range(0, 600, 60), "one device": (0, 300, 3000)}
    send_times |= {"unlisted": range(0, 60, 10), "quick": (0, 30)}
    events = [
        make_event(str(second), second, sensor=sensor)
        for sensor in send_times
        for second in send_times[sensor]
    ]
    registry = [
        ("five devices", None, 300),
        ("one device", None, 300),
        ("quick", None, 30),
        ("silent", None, 5),
    ]
    assert_same_rows(
        query(
            "sensor_send_rates",
            event_log=make_timed_records(*enumerate(events)),
            sensor_registry=registry,
        ),
        [
            ("five devices", 10, 2, 300, 5.0, True),
            ("one device", 3, 3, 300, 1.0, False),
            ("unlisted", 6, 1, 60, 6.0, True),
            ("quick", 2, 1, 30, 1.0, False),
        ],
    )


def test_pane_increments(query):
    log = [
        make_changelog_record(1, 2),
        make_changelog_record(2, 2),
        make_changelog_record(3, 5),
        (0, 4, at(4), WINDOW_KEY.encode(), b"{"),
        make_changelog_record(5, 1),
        make_changelog_record(6, None),
        make_changelog_record(7, 3),
    ]
    result_df = query("pane_increments", aggregate_log=log).select(
        "msg_offset", "increment"
    )
    assert_same_rows(result_df, [(1, 2), (3, 3), (5, -4), (6, -1), (7, 3)])


def test_changelog_integrity_audit(query):
    log = [
        make_changelog_record(1, 3),
        make_changelog_record(2, None),
        make_changelog_record(3, 2),
        make_changelog_record(4, key=None),
        (0, 5, at(5), WINDOW_KEY.encode(), b"[]"),
        make_changelog_record(6, key="other", schema_version=2),
        make_changelog_record(
            7, 2, window_end=format_window_bound(120), max_temperature_c=math.inf
        ),
        make_changelog_record(8, 2, sensor_id=None),
    ]
    result_df = query("changelog_integrity_audit", aggregate_log=log).select(
        "msg_offset", "problem"
    )
    expected = [
        (3, "count_fell"),
        (4, "no_key"),
        (5, "malformed"),
        (6, "key_mismatch"),
        (6, "bad_version"),
    ]
    assert_same_rows(
        result_df,
        [*expected, (7, "bad_window"), (7, "not_finite"), (8, "missing_field")],
    )


def test_window_settling_times(query):
    log = [
        make_changelog_record(10),
        make_changelog_record(59, 2),
        make_changelog_record(60, 3),
        make_changelog_record(70, None),
        make_changelog_record(80, 3),
        make_changelog_record(90, key="once"),
    ]
    result_df = query("window_settling_times", aggregate_log=log)
    assert_same_rows(
        result_df,
        [(WINDOW_KEY, 4, 2, 1, at(10), at(60)), ("once", 1, 0, 0, at(90), at(90))],
    )


def test_changelog_as_of(query):
    deleted = [
        make_changelog_record(1, key="gone"),
        make_changelog_record(2, None, key="gone"),
        make_changelog_record(40, key="gone"),
    ]
    unchanged = [make_changelog_record(3, 7, key="kept")]
    updated = [
        make_changelog_record(10, 5),
        make_changelog_record(30, 2),
        (0, 31, at(31), WINDOW_KEY.encode(), b"{"),
        make_changelog_record(32, None),
        make_changelog_record(33, 9),
    ]
    result_df = query(
        "changelog_as_of",
        at(30),
        aggregate_log=[
            *deleted,
            *unchanged,
            *updated,
            make_changelog_record(50, key="new"),
        ],
    )
    assert_same_rows(
        result_df.select("changelog_key", "count", "superseded_at"),
        [(WINDOW_KEY, 2, at(32)), ("kept", 7, None)],
    )


def test_heat_episodes(query):
    rows = make_readings(
        (0, 31.0),
        (5, 85.0),
        (30, 33.0),
        (61, 35.0),
        (70, 35.0),
        (71, 30.0),
        (72, 31.0),
        (82, 32.0),
    )
    assert_same_rows(
        query("heat_episodes", sensor_readings=rows + rows[:1]),
        [
            (0, "s1", at(0), at(1800), 2, 33.0, 32.0),
            (6, "s1", at(4320), at(4920), 2, 32.0, 31.5),
        ],
    )


def test_sensor_room_history(query):
    rows = make_readings(
        *[
            (minute, None, None, room)
            for minute, room in enumerate(["a", None, "a", "b", "a"])
        ]
    )
    assert_same_rows(
        query("sensor_room_history", sensor_readings=rows + rows[:1]).drop("sensor_id"),
        [
            (0, at(0), at(120), 2, "a"),
            (3, at(180), at(180), 1, "b"),
            (4, at(240), at(240), 1, "a"),
        ],
    )


def test_humidity_imputation(query):
    linear_rows = make_readings(
        *[(n, float(n), 10.0 * n) for n in range(10)], (10, 4.5, None), (11, 20.0, -1.0)
    )
    small_sample_rows = make_readings(
        *[(n, float(n), 10.0 * n) for n in range(9)],
        (9, 1.0, math.nan),
        sensor="few",
        first_id=100,
    )
    invalid_only_rows = make_readings((0, 1.0, 101.0), sensor="none", first_id=200)
    result_df = query(
        "humidity_imputation",
        sensor_readings=linear_rows + small_sample_rows + invalid_only_rows,
    )
    expected = [
        (10, "line", 45.0),
        (11, "line", 100.0),
        (109, "mean", 40.0),
        (200, "none", None),
    ]
    assert_same_rows(
        result_df.select("reading_id", "method", "filled_humidity_pct"), expected
    )


def test_curate_readings(query):
    stuck_points = [(12 * n, 20.0) for n in range(6)]
    rows = make_readings(
        *stuck_points,
        (60, 20.5),
        (70, 40.0),
        (80, 85.0),
        (90, None),
        (100, 21.0),
        (110, 22.0),
    )
    inspection_points = [
        (1, 13, 15.0),
        (2, 61, 20.0),
        (3, 71, 10.0),
        (4, 110, 20.0),
        (5, 110, 21.0),
        (6, 110, math.nan),
    ]
    inspections = [
        (inspection_id, "s1", at(60 * minute), reference_c, None)
        for inspection_id, minute, reference_c in inspection_points
    ]
    result_df = query(
        "curate_readings",
        sensor_readings=rows + rows[-1:],
        sensor_inspections=inspections,
    )
    assert_same_rows(
        result_df.select("reading_id", "quality", "inspection_id", "calibrated_c"),
        [
            *[(reading_id, "stuck", None, None) for reading_id in range(6)],
            (6, "good", None, 20.5),
            (7, "spike", None, None),
            (8, "impossible", None, None),
            (9, "incomplete", None, None),
            (10, "good", 2, 20.5),
            (11, "good", 5, 21.0),
        ],
    )
