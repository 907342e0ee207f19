"""Small edge-case tables with frequent ties, boundary values, nulls and duplicates, skewed towards one sensor.

All values, including the corrupt ones, are synthetic.
"""

from __future__ import annotations

import json
import math
from itertools import cycle
from pathlib import Path
from random import Random

from dewline.schemas import TABLE_SCHEMAS
from tests.support import ABSENT, at, format_window_bound, make_event, write_file

SENSOR_IDS = ["hot"] * 4 + [
    "HOT",
    "hot ",
    'a|b"\\',
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f321",
    "unlisted",
]
ROOMS = ["hall"] * 5 + ["Hall", "", None]
# Eleven hours after the base timestamp, so that time series cross midnight.
MIDNIGHT_OFFSET_S = 11 * 3600


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    random = Random(seed)
    for name, build_rows in _TABLE_BUILDERS.items():
        rows = build_rows(random)
        random.shuffle(rows)
        write_file(output_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(output_dir)


def _build_log_records(random: Random, entries: list[tuple]) -> list[tuple]:
    """Build log records from (arrival_s, key, value). Offsets repeat across partitions and are not in time order."""
    random.shuffle(entries)
    return [
        (i % 3, i // 3 * 2, at(arrival_s), *key_value)
        for i, (arrival_s, *key_value) in enumerate(entries)
    ]


def _build_event_log(random: Random) -> list[tuple]:
    entries = [
        (i // 2, b"hot", make_event("flood", 10, 31.0, "hot")) for i in range(500)
    ]
    for _ in range(1000):
        arrival_s = 30 * random.randrange(30)
        sensor_id = random.choice(SENSOR_IDS)
        event_time_s = arrival_s - random.choice(
            [0, 0, 0, 0.001, 30, 60, 90, 120, 400, -30]
        )
        temperature = random.choice(
            [28.9, 29, 30, 30.1, 2.675, 25.125, -127, "29.5", True] * 5
            + [math.nan, "-inf"]
        )
        edge_cases = [
            {"location": 7},
            {"location": ""},
            {"location": "hall"},
            {"fw": "4"},
            {"humidity_pct": "inf"},
        ]
        invalid_cases = [
            {"schema_version": 2},
            {"key": "other"},
            {"location": ABSENT},
            {"humidity_pct": "50,5"},
        ]
        value = make_event(
            random.choice("abc "),
            event_time_s,
            temperature,
            sensor_id,
            **random.choice([{}] * 20 + edge_cases + invalid_cases),
        )
        key = random.choice([sensor_id.encode()] * 15 + [None, b"", b"\xff"])
        entries.append(
            (
                arrival_s,
                key,
                random.choice([value] * 40 + [None, value[:-1], value + b"x", b"[]"]),
            )
        )
    return _build_log_records(random, entries)


def _build_aggregate(random: Random, sensor_id: str, start_s: int) -> dict:
    return {
        "sensor_id": sensor_id,
        "window_start": format_window_bound(start_s),
        "window_end": format_window_bound(start_s + 60),
        "count": random.choice([0, 1, 1, 1, 2]),
        "avg_temperature_c": random.choice([20.5] * 6 + [math.nan, None]),
        "max_temperature_c": random.choice([21.0] * 5 + [35.0, math.inf]),
        "avg_humidity_pct": 50.0,
        "schema_version": 1,
    }


def _build_aggregate_log(random: Random) -> list[tuple]:
    entries = []
    for i in range(600):
        sensor_id, start_s = (
            ("hot", 0)
            if i < 200
            else (random.choice(SENSOR_IDS), 1200 * random.randrange(12))
        )
        invalid_cases = [
            {"count": 2.0},
            {"count": "2"},
            {"schema_version": 2**31},
            {"window_end": "soon"},
            {"sensor_id": "x"},
        ]
        value = json.dumps(
            _build_aggregate(random, sensor_id, start_s)
            | random.choice([{}] * 25 + invalid_cases)
        ).encode()
        key = random.choice(
            [f"{sensor_id}|{format_window_bound(start_s)}".encode()] * 30
            + [None, b"\xff", b"stray"]
        )
        entries.append(
            (
                start_s + random.choice([0, 59, 60]),
                key,
                random.choice([value] * 8 + [None, None, value[1:]]),
            )
        )
    return _build_log_records(random, entries)


def _build_aggregate_store(random: Random) -> list[tuple]:
    keys = [
        (sensor_id, start_s)
        for sensor_id in sorted(set(SENSOR_IDS))
        for start_s in range(-2400, 9600, 1200)
    ]
    return [tuple(_build_aggregate(random, *key).values()) for key in keys]


def _build_sensor_readings(random: Random) -> list[tuple]:
    rows = []
    for sensor_id in SENSOR_IDS:
        offset_s = MIDNIGHT_OFFSET_S - 7200
        temperature = 25.0
        room = random.choice(ROOMS[:6])
        for _ in range(160):
            offset_s += random.choice(
                [0, 300, 600, 600, 900, 900, 1800, 2100] * 3 + [7200, 7500]
            )
            if random.random() < 0.2:
                temperature = random.choice(
                    [29.9, 30.0, 30.1, 30.3, 31.25, -50.0, 80.0]
                )
            event_time_s = offset_s + random.choice([0] * 20 + [0.000001, -1e9])
            upload_time_s = event_time_s + random.choice(
                [0] * 8 + [60, 120, 40_000, 86_400, 86_401, -1]
            )
            measured_temperature = random.choice(
                [temperature] * 30 + [None, math.nan, 85.0]
            )
            humidity = random.choice(
                [0.0, 35.5, 60.1, 97.0, 100.0, None, math.nan, 655.3]
            )
            row = [
                len(rows),
                sensor_id,
                random.choice([room] * 60 + ROOMS),
                at(event_time_s),
                at(upload_time_s),
                measured_temperature,
                humidity,
            ]
            if random.random() < 0.03:
                row[random.choice([1, 3, 4])] = None
            rows.append(tuple(row))
    hot_key_row = (
        -1,
        "hot",
        "hall",
        at(MIDNIGHT_OFFSET_S),
        at(MIDNIGHT_OFFSET_S),
        30.5,
        50.0,
    )
    return rows + random.sample(rows, 100) + [hot_key_row] * 1000


def _build_window_partials(random: Random) -> list[tuple]:
    totals = [
        (0, 0.0, None, 0.0),
        (1, 2.675, 2.675, 25.125),
        (3, 60.1 + 1e-13, 21.0, 150.3),
        (2, 41.0, 20.6, 99.9),
    ]
    totals = totals * 5 + [(1, math.nan, math.nan, 50.0), (1, 20.0, None, -math.inf)]
    window_starts = [
        at(MIDNIGHT_OFFSET_S + offset_s) for offset_s in (-3660, -3600, -60, 0, 30, 60)
    ]
    rows = [
        (
            i,
            random.choice(SENSOR_IDS),
            random.choice(window_starts),
            *random.choice(totals),
        )
        for i in range(120)
    ]
    return rows + rows[:1] * 60


def _build_sensor_registry(random: Random) -> list[tuple]:
    registered_ids = sorted({*SENSOR_IDS, "mute"} - {"unlisted"})
    intervals = cycle([10, 1, 120, 0, None])
    return [
        (sensor_id, random.choice(ROOMS), next(intervals))
        for sensor_id in registered_ids
    ]


def _build_sensor_inspections(random: Random) -> list[tuple]:
    return [
        (
            inspection_id,
            random.choice([*SENSOR_IDS, "mute", None]),
            random.choice(
                [at(MIDNIGHT_OFFSET_S + 300 * random.randrange(300))] * 20 + [None]
            ),
            random.choice([25.0, None]),
            random.choice([True, False, None]),
        )
        for inspection_id in range(300)
    ]


_TABLE_BUILDERS = {
    "event_log": _build_event_log,
    "aggregate_log": _build_aggregate_log,
    "aggregate_store": _build_aggregate_store,
    "sensor_readings": _build_sensor_readings,
    "window_partials": _build_window_partials,
    "sensor_registry": _build_sensor_registry,
    "sensor_inspections": _build_sensor_inspections,
}
