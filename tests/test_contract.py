"""Tests for record decoding and validation. All corrupted records are synthetic."""

from __future__ import annotations

import json
import math
from datetime import datetime
from random import Random

from dewline.jobs.quarantine import quarantine, recover
from dewline.operators.changelog import decode_panes
from dewline.operators.contract import (
    EVENT_COLUMNS,
    with_violated_rule,
    check_records,
    get_rejected_records,
    parse_valid_events,
)
from dewline.operators.profiling import profile_values, profile_fields
from dewline.operators.rejects import repair_and_revalidate
from dewline.plans import ingest
from dewline.schemas import POSITION_COLUMNS
from dewline.sources.topics import FolderTopic
from tests.support import (
    ABSENT,
    assert_same_rows,
    at,
    make_event,
    create_df,
    make_sequential_records,
    load_duckdb_tables,
    to_tuples,
)

BOM = b"\xef\xbb\xbf"
MISSING_TIMEZONE_ERROR = "timestamp must include timezone"


def make_nested_event(event: bytes, depth: int) -> bytes:
    """Replace the event's location with nested objects so that its total nesting depth is ``depth``."""
    return event.replace(b'"lab"', b'{"in":' * (depth - 2) + b"0" + b"}" * (depth - 2))


REJECTED_CASES = [
    (None, "V1", "Kafka value is null"),
    (b"", "V2", "invalid JSON"),
    (b"plain words", "V2", "invalid JSON"),
    (make_event().replace(b"lab", b"l\xffb"), "V2", "invalid JSON"),
    (make_event().replace(b"lab", b"l\tb"), "V2", "invalid JSON"),
    (make_event().replace(b"lab", rb"l\xb"), "V2", "invalid JSON"),
    (make_event().replace(b'"', b"'"), "V2", "invalid JSON"),
    (make_event().replace(b"25.0", b"025.0"), "V2", "invalid JSON"),
    (make_event().replace(b"25.0", b"+Infinity"), "V2", "invalid JSON"),
    (make_event().replace(b"25.0", b"-INF"), "V2", "invalid JSON"),
    (make_event()[:-1] + b",}", "V2", "invalid JSON"),
    (make_event() + b" tail", "V2", "invalid JSON"),
    (make_event() + b",1]", "V2", "invalid JSON"),
    (make_event() + make_event(), "V2", "invalid JSON"),
    (BOM + make_event(), "V2", "invalid JSON"),
    (b"[" * 5000, "V2", "invalid JSON"),
    (b"I" + b'"\\' * 200_000, "V2", "invalid JSON"),
    *[
        (
            make_nested_event(make_event(), 20_000).replace(b":0}", invalid_fragment),
            "V2",
            "invalid JSON",
        )
        for invalid_fragment in (
            b":0]",
            b":}",
            b":0,}",
            b":01}",
            b":+INF}",
            b':"\t"}',
            b':"\\x"}',
            b":0",
            b":0}}",
        )
    ],
    (make_nested_event(make_event(), 990) + b',"more":1', "V2", "invalid JSON"),
    (make_event().replace(b"25.0", b"0" + b"1" * 1200), "V2", "invalid JSON"),
    (make_event(**{"n" * 60_000: 1}).replace(b'n":', b'\t":'), "V2", "invalid JSON"),
    (b"[" * 5000 + b"]" * 5000, "V3", "event must be a JSON object"),
    (b"[1]", "V3", "event must be a JSON object"),
    (b" null", "V3", "event must be a JSON object"),
    (b'"{}"', "V3", "event must be a JSON object"),
    (
        make_event(key=ABSENT, emitted_at=ABSENT),
        "V4",
        "missing fields: ['emitted_at', 'key']",
    ),
    (make_event(event_id=ABSENT, Event_ID="e1"), "V4", "missing fields: ['event_id']"),
    (make_event(payload=None), "V5", "payload must be an object"),
    (make_event(payload="{}"), "V5", "payload must be an object"),
    (
        make_event(sensor_id=ABSENT, location=ABSENT),
        "V6",
        "missing payload fields: ['location', 'sensor_id']",
    ),
    (make_event(event_time=5), "V7", "timestamp must be a string"),
    (make_event(event_time="2026-09-09T13:00:05"), "V7", MISSING_TIMEZONE_ERROR),
    (make_event(event_time="20260909"), "V7", MISSING_TIMEZONE_ERROR),
    (make_event(event_time="2026-02-29T13:00:05.000Z"), "V7", "invalid timestamp"),
    (make_event(event_time="2026-04-31"), "V7", "invalid timestamp"),
    (make_event(event_time="2026-09-09T24:00:00Z"), "V7", "invalid timestamp"),
    (make_event(event_time="2026-09-09T13:00:60Z"), "V7", "invalid timestamp"),
    (make_event(event_time="2026-09-09T13:00:05 UTC"), "V7", "invalid timestamp"),
    (make_event(event_time="2026-09-09T13:00:05Z\n"), "V7", "invalid timestamp"),
    (make_event("", event_time="soon"), "V7", "invalid timestamp"),
    (make_event(emitted_at=None), "V8", "timestamp must be a string"),
    (make_event(emitted_at="2026-09-09 13:00"), "V8", MISSING_TIMEZONE_ERROR),
    (make_event(""), "V9", "event_id must be a non-empty string"),
    (make_event(7), "V9", "event_id must be a non-empty string"),
    (make_event(math.nan), "V9", "event_id must be a non-empty string"),
    (make_event(sensor=""), "V10", "key must be a non-empty string"),
    (make_event(key="S1"), "V11", "key must match payload.sensor_id"),
    (make_event(key="1", sensor_id=1), "V11", "key must match payload.sensor_id"),
    (
        make_event()[:-1] + b', "key": "later"}',
        "V11",
        "key must match payload.sensor_id",
    ),
    *[
        (make_event(schema_version=version), "V12", "unsupported schema_version")
        for version in (2, 1.5, "1", None, False)
    ],
    *[
        (make_event(temperature=value), "V13", "not a number")
        for value in ("1f", "0x1A", "", ".", "true", None, [1], {})
    ],
    (make_event(humidity_pct="25,5"), "V14", "not a number"),
]

OVERSIZED_CASES = [
    (make_nested_event(make_event(), 401), "location_name", None),
    (
        make_nested_event(make_event(temperature=7, after="]}"), 50_000),
        "temperature_c",
        7.0,
    ),
    (make_event().replace(b"25.0", b"1" * 1200), "temperature_c", math.inf),
    (make_event().replace(b"25.0", b"25.5" + b"0" * 1_000_000), "temperature_c", 25.5),
    *[
        (prefix + make_event(**{"n" * 60_000: 1}), "event_id", "e1")
        for prefix in (b"", b" ")
    ],
    (make_event("1" * 1200, location="é" * 30_000), "event_id", "1" * 1200),
]

ACCEPTED_CASES = [
    *OVERSIZED_CASES,
    (make_event(), "temperature_c", 25.0),
    (b" \t\r\n" + make_event() + b"\n", "sensor_id", "s1"),
    (make_event(" "), "event_id", " "),
    (make_event(sensor='a"\\|\t\0é\U0001f321'), "sensor_id", 'a"\\|\t\0é\U0001f321'),
    (make_event(sensor="é" * 200), "sensor_id", "é" * 200),
    (
        make_event().replace(b'"key": "s1"', rb'"k\u0065y": "s\u0031"'),
        "sensor_id",
        "s1",
    ),
    (
        make_event(sensor="\U0001f321\\ud800\udc00x", tags=[]),
        "sensor_id",
        "\U0001f321\\ud800?x",
    ),
    (make_event(schema_version=1.0), "event_id", "e1"),
    (make_event(schema_version=True), "event_id", "e1"),
    (
        make_event(notes='"\\' * 20_000, nested=json.loads("[" * 300 + "]" * 300)),
        "event_id",
        "e1",
    ),
    (make_event(location="+INF, NaN]", tags=[]), "location_name", "+INF, NaN]"),
    (make_event(location=""), "location_name", ""),
    (make_event(location=None), "location_name", None),
    (make_event(location={"floor": 2}), "location_name", None),
    (make_event()[:-2] + b', "temperature_c": 9}}', "temperature_c", 9.0),
    (make_event(temperature=" 25.5\n"), "temperature_c", 25.5),
    (make_event(temperature="+.1E3"), "temperature_c", 100.0),
    (make_event(temperature="-iNf"), "temperature_c", -math.inf),
    (make_event(temperature="-nan"), "temperature_c", math.nan),
    (make_event(temperature=math.nan), "temperature_c", math.nan),
    (make_event(temperature=math.inf), "temperature_c", math.inf),
    (make_event(temperature=10**50), "temperature_c", 1e50),
    (make_event(temperature=True), "temperature_c", 1.0),
    (make_event(humidity_pct=False), "humidity_pct", 0.0),
    (make_event(event_time="2026-09-09T10:00:05-03:00"), "event_time", at(5)),
    (make_event(event_time="2026-09-09 18:45:05,25+0545"), "event_time", at(5.25)),
    (make_event(event_time="20260909T1501+02"), "event_time", at(60)),
    (make_event(event_time="2026-09-09T130005Z"), "event_time", at(5)),
    (
        make_event(event_time="2026-09-09T13:00:59.999999999Z"),
        "event_time",
        at(59.999999),
    ),
    (
        make_event(event_time="2028-02-29T00:00:00Z"),
        "event_time",
        datetime(2028, 2, 29),
    ),
    (make_event(emitted_at="0001-01-02T00:00:00Z"), "emitted_at", datetime(1, 1, 2)),
]


def test_invalid_records_report_rule_and_reason(spark):
    records = create_df(
        spark, make_sequential_records(*[value for value, _, _ in REJECTED_CASES])
    )
    expected = [
        (offset, rule, reason)
        for offset, (_, rule, reason) in enumerate(REJECTED_CASES)
    ]
    for validated_df in (
        check_records(records, explain=True),
        get_rejected_records(records),
    ):
        assert_same_rows(validated_df.select("msg_offset", "rule", "reason"), expected)
    for validated_df in (check_records(records), with_violated_rule(records)):
        assert_same_rows(
            validated_df.select("msg_offset", "rule"), [row[:2] for row in expected]
        )


def test_valid_edge_cases_parse_to_expected_values(spark):
    records = create_df(
        spark, make_sequential_records(*[value for value, _, _ in ACCEPTED_CASES])
    )
    parsed_rows = parse_valid_events(records).toArrow().to_pylist()
    assert_same_rows(
        [
            (row["msg_offset"], row[ACCEPTED_CASES[row["msg_offset"]][1]])
            for row in parsed_rows
        ],
        [(offset, value) for offset, (_, _, value) in enumerate(ACCEPTED_CASES)],
        tolerance=0,
    )


def make_corrupted_events(count: int) -> list[bytes]:
    rng = Random(7)
    fragments = [bytes([byte]) for byte in b'"\\{}[],: \t\n0123456789.-+eEZT\xff'] + [
        b"",
        b"NaN",
        b"null",
        rb"\u0041",
    ]
    corrupted_events = []
    for _ in range(count):
        value = rng.choice(
            [
                make_event(),
                make_event(sensor="é", fw="4.2"),
                make_event(event_time="2024-02-29T23:59:59+14:00"),
            ]
        )
        position = rng.randrange(len(value) + 1)
        corrupted_events.append(
            value[:position]
            + rng.choice(fragments)
            + value[position + rng.choice([0, 1, 1, 4]) :]
        )
    return corrupted_events


def test_decoding_matches_stdlib_json(spark):
    def get_expected_status(value: bytes) -> str:
        try:
            json.loads(value.decode())
        except UnicodeDecodeError:
            return "not_utf8"
        except json.JSONDecodeError:
            return "not_json"
        return "ok"

    values = make_corrupted_events(6000)
    actual_df = profile_values(
        create_df(spark, make_sequential_records(*values))
    ).select("msg_offset", "status")
    assert_same_rows(actual_df, enumerate(map(get_expected_status, values)))


def test_layout_fast_path_matches_full_parser(spark):
    values = make_corrupted_events(6000)
    # A leading space leaves the JSON equivalent but matches no known layout, bypassing the fast path.
    fast_path_df, full_parse_df = (
        create_df(spark, make_sequential_records(*[prefix + value for value in values]))
        for prefix in (b"", b" ")
    )
    assert_same_rows(
        *[
            get_rejected_records(df).select("msg_offset", "rule", "reason")
            for df in (fast_path_df, full_parse_df)
        ]
    )
    assert_same_rows(
        *[
            parse_valid_events(df).select("msg_offset", *EVENT_COLUMNS)
            for df in (fast_path_df, full_parse_df)
        ],
        0,
    )


def test_decoders_handle_pathological_records(spark):
    def make_event_with_extra_fields(fields: bytes) -> bytes:
        return make_event(schema_version="1")[:-2] + b", " + fields + b"}}"

    values = [
        make_nested_event(make_event(schema_version="1"), 400),
        make_event_with_extra_fields(rb'"\ud800": [1], "\ud801": 2, "?": 3, "": 4'),
        make_event_with_extra_fields(
            b'"mixed": [1, "a", {"b": 1}, [2], null, 1e999, 0.' + b"0" * 60 + b"1]"
        ),
        make_event_with_extra_fields(
            b", ".join(b'"k%d": "[["' % i for i in range(5000))
        ),
    ]
    records = create_df(spark, make_sequential_records(*values))
    assert_same_rows(
        repair_and_revalidate(get_rejected_records(records)).select(
            "original.rule", "rule"
        ),
        [("V12", None)] * 4,
    )
    assert_same_rows(decode_panes(records).select("status"), [("ok",)] * 4)
    assert_same_rows(profile_values(records).select("field_count"), [(6,)] * 4)
    assert profile_fields(records).filter("field_name = 'key'").first().records == 4


def test_oversized_records_decode_correctly(spark):
    long_key = "n" * 60_000
    long_keys_json = f'{{"{long_key}": 1, "\\u006e{long_key[1:]}": "the same name", "{long_key}x": []}}'.encode()
    values = [*[value for value, _, _ in OVERSIZED_CASES], long_keys_json]
    value_profile_df = profile_values(
        create_df(spark, make_sequential_records(*values))
    ).select("msg_offset", "status", "field_count")
    assert_same_rows(
        value_profile_df,
        [
            (offset, "ok", count)
            for offset, count in enumerate([6, 7, 6, 6, 7, 7, 6, 2])
        ],
    )
    field_profile_df = profile_fields(
        create_df(spark, make_sequential_records(long_keys_json))
    ).select("field_name", "json_type")
    assert_same_rows(
        field_profile_df, [(long_key, "string"), (f"{long_key}x", "array")]
    )


def test_repair_preserves_unrelated_bytes(spark):
    def make_raw_event(event_time, version, temperature):
        return (
            '{ "extra" : [NaN, 1.50, 123456789012345678901234567890123456789012, {"temperature_c": "1,5"}],\n'
            f'"schema_version": "1", "payload": {{"temperature_c": {temperature}, "humidity_pct": 5e1, "location": '
            '{"humidity_pct": "a,b"}, "sensor_id": "s\\u0031", "schema_version": "1"}, "humidity_pct": "x,y", '
            f'"event_time" : "{event_time}", "schema\\u005fversion":{version}, "key": "s1", "event_id": "e,1", '
            '"emitted_at": "2026-09-09T13:00:05-03"}'
        ).encode()

    rejected_df = get_rejected_records(
        create_df(
            spark,
            make_sequential_records(
                BOM + make_raw_event("2026-09-09 13:00", '"1"', '"25,5"')
            ),
        )
    )
    repaired_df = repair_and_revalidate(rejected_df).select("rule", "msg_value")
    assert to_tuples(repaired_df) == [
        (None, make_raw_event("2026-09-09 13:00Z", 1, '"25.5"'))
    ]


def test_quarantine_is_idempotent(spark, tmp_path):
    records = create_df(spark, make_sequential_records(make_event(), b"\xff", b"\xff"))
    quarantine(records, str(tmp_path))
    assert_same_rows(
        quarantine(records, str(tmp_path)).select("msg_offset", "msg_value"),
        [(1, b"\xff"), (2, b"\xff")],
    )


def test_recovery_repairs_only_known_errors(spark, tmp_path):
    repairable_values = [
        BOM
        + make_event(
            "all",
            temperature="25,5",
            schema_version="1",
            emitted_at="2026-09-09T13:00:05",
            extra=[1, None],
        ),
        make_event("zone", temperature=math.nan, event_time="20260909T1300"),
        make_event("comma", humidity_pct="50,5", location="a,b"),
    ]
    unrepairable_values = [
        None,
        BOM + BOM + make_event(),
        make_event(event_time="2026-09-09"),
        make_event(schema_version="1.0"),
        make_event(temperature="1,000,5"),
        make_event(math.nan, schema_version="1"),
    ]
    rejected_df = get_rejected_records(
        create_df(
            spark,
            make_sequential_records(
                make_event(), *repairable_values, *unrepairable_values
            ),
        )
    )

    recovered_df = recover(rejected_df, str(tmp_path))

    assert_same_rows(
        recovered_df.select(
            "original_rule",
            "event_id",
            "location_name",
            "event_time",
            "temperature_c",
            "humidity_pct",
        ),
        [
            ("V2", "all", "lab", at(5), 25.5, 50.0),
            ("V7", "zone", "lab", at(0), math.nan, 50.0),
            ("V14", "comma", "a,b", at(5), 25.0, 50.5),
        ],
    )
    published_df = (
        FolderTopic(f"{tmp_path}/recovered").read(spark).orderBy("msg_offset")
    )
    assert_same_rows(
        parse_valid_events(published_df).select(*EVENT_COLUMNS),
        recovered_df.select(*EVENT_COLUMNS),
    )
    key, value = published_df.select("msg_key", "msg_value").first()
    assert key == b"s1" and json.loads(value)["extra"] == [1, None]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/remaining_rejects"),
        rejected_df.filter("msg_offset > 3"),
    )


def test_recovery_matches_reference_on_sample_data(spark, sample_dir):
    def repair_value(value: bytes) -> bytes | None:
        try:
            body = json.loads(value.removeprefix(BOM).decode())
            for name in ("event_time", "emitted_at"):
                body[name] += "" if datetime.fromisoformat(body[name]).tzinfo else "Z"
            for name, field_value in body["payload"].items():
                if name in ("temperature_c", "humidity_pct") and isinstance(
                    field_value, str
                ):
                    body["payload"][name] = field_value.replace(",", ".")
            return json.dumps(
                body | ({"schema_version": 1} if body["schema_version"] == "1" else {})
            ).encode()
        except (ValueError, LookupError, TypeError, AttributeError):
            return None

    rejected_positions = set(
        to_tuples(
            ingest.validate_records(spark, sample_dir)
            .filter("NOT valid")
            .select(*POSITION_COLUMNS)
        )
    )
    with load_duckdb_tables(sample_dir) as connection:
        log_rows = connection.sql(
            "SELECT msg_partition, msg_offset, msg_value FROM event_log"
        ).fetchall()
    repaired_records = [
        (*position, at(0), None, repair_value(value))
        for *position, value in log_rows
        if tuple(position) in rejected_positions
    ]

    recovered_df = ingest.recover_rejects(spark, sample_dir).drop("original_rule")
    assert recovered_df.count() > 0
    assert_same_rows(
        recovered_df,
        parse_valid_events(create_df(spark, repaired_records)).select(
            *recovered_df.columns
        ),
    )
