"""Tests for publishing to topics. Where possible, output is verified without the library's own decoders."""

from __future__ import annotations

import json
import math
import uuid
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from dewline.operators.changelog import decode_panes
from dewline.plans import changelog
from dewline.schemas import AGGREGATE_FIELDS
from dewline.sources.tables import read_table
from dewline.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    make_sequential_records,
    to_tuples,
)


def expected_events(readings):
    events = {}
    for (
        reading_id,
        sensor,
        room,
        event_time,
        upload_time,
        temperature,
        humidity,
    ) in to_tuples(readings):
        if (
            sensor
            and event_time
            and upload_time
            and all(x is not None and math.isfinite(x) for x in (temperature, humidity))
        ):
            event_id = str(
                uuid.uuid5(uuid.NAMESPACE_DNS, f"sensor-event-42-{reading_id}")
            )
            timestamps = [
                f"{timestamp:%Y-%m-%dT%H:%M:%S.%f}"[:-3] + "Z"
                for timestamp in (event_time, upload_time)
            ]
            events[reading_id] = (
                event_id,
                sensor,
                *timestamps,
                1,
                sensor,
                room,
                temperature,
                humidity,
            )
    return events


def test_published_readings_round_trip(spark, awkward_dir):
    published_rows = to_tuples(changelog.publish_readings(spark, awkward_dir))
    expected = expected_events(
        read_table(spark, awkward_dir, "sensor_readings")
    ).values()
    assert_same_rows([row[:-1] for row in published_rows], expected, tolerance=0)
    for *fields, value in published_rows:
        *envelope, payload = json.loads(value).values()
        assert [*envelope, *payload.values()] == fields


def test_republished_aggregates_match_store(spark, sample_dir):
    republished_df = changelog.republish_aggregates(spark, sample_dir).select(
        *AGGREGATE_FIELDS
    )
    assert_same_rows(
        republished_df, read_table(spark, sample_dir, "aggregate_store"), tolerance=0
    )


def test_pane_fields_with_wrong_type_decode_to_null(spark):
    values = [
        b'{"sensor_id": 7, "count": 2.0, "avg_temperature_c": "1", "schema_version": true}',
        b'{"sensor_id": "", "count": 9223372036854775807, "avg_temperature_c": 1e2, "schema_version": 2147483648}',
        b'{"count": 1e1, "avg_temperature_c": -Infinity, "schema_version": 5, "schema_version": -0}',
    ]
    decoded_df = decode_panes(create_df(spark, make_sequential_records(*values)))
    assert_same_rows(
        decoded_df.select(
            "status", "sensor_id", "count", "avg_temperature_c", "schema_version"
        ),
        [
            ("ok", None, None, None, None),
            ("ok", "", 2**63 - 1, 100.0, None),
            ("ok", None, None, -math.inf, 0),
        ],
    )


def test_open_topic_parses_uri():
    assert open_topic("s3a://bucket/events") == FolderTopic("s3a://bucket/events")
    assert open_topic("kafka://a:9092,b:9092/events") == KafkaTopic(
        "a:9092,b:9092", "events"
    )
    with pytest.raises(ValueError):
        open_topic("kafka://a:9092")


def test_kafka_read_and_write_options():
    topic = KafkaTopic("a:9092", "events", {"maxOffsetsPerTrigger": "500"})
    expected_read_options = {
        "subscribe": "events",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    expected_write_options = {
        "kafka.bootstrap.servers": "a:9092",
        "topic": "events",
        "kafka.acks": "all",
        "kafka.retries": "5",
    }
    assert expected_read_options.items() <= topic.read_options().items()
    assert expected_write_options.items() <= topic.write_options().items()


def test_kafka_backlog_is_computed_from_progress_offsets():
    progress = SimpleNamespace(
        endOffset='{"events": {"0": 10}}', latestOffset='{"events": {"0": 25, "1": 4}}'
    )
    assert KafkaTopic("a:9092", "events").backlog(progress) == {0: 15, 1: 4}
