"""Validate raw records against the event contract and parse the valid ones into typed columns.

A record is rejected under the first rule that it violates:

====  ==================================================================
V1    the value is null
V2    it is not UTF-8 holding exactly one JSON value
V3    it is not an object
V4    an event field is missing (a JSON null counts as present)
V5    ``payload`` is not an object
V6    a payload field is missing
V7    ``event_time`` is not an ISO-8601 string with a timezone
V8    ``emitted_at`` is not an ISO-8601 string with a timezone
V9    ``event_id`` is not a non-empty string
V10   ``key`` is not a non-empty string
V11   ``payload.sensor_id`` is not the same string as ``key``
V12   ``schema_version`` is neither the number 1 nor true
V13   ``temperature_c`` is not a number, boolean or numeric string
V14   ``humidity_pct`` is not a number, boolean or numeric string
====  ==================================================================

Nothing else is validated: extra fields, out-of-range readings and any location are accepted.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    isnotnull,
    isnull,
    lit,
    when,
)

from dewline.functions.columns import first_match, bind_once, record, with_struct_fields
from dewline.functions.documents import (
    Tokens,
    is_object,
    number_value,
    extract_json_fields,
    string_value,
)
from dewline.functions.layouts import (
    PLAIN_NUMBER,
    PLAIN_TEXT,
    capture_group,
    capture_group_text,
    build_object_pattern,
    with_layout_match,
    with_extracted_values,
)
from dewline.functions.numbers import parse_number
from dewline.functions.times import (
    VALID_TIMESTAMP,
    is_naive_timestamp,
    parse_zoned_time,
)
from dewline.schemas import (
    EVENT_FIELDS,
    MEASURE_COLUMNS,
    PAYLOAD_FIELDS,
    RECORD_SCHEMA,
    SCHEMA_VERSION,
)
from dewline.sources.storage import staged

RULES = tuple(f"V{number}" for number in range(1, 15))
EVENT_COLUMNS = (
    "event_id",
    "sensor_id",
    "location_name",
    "event_time",
    "emitted_at",
    *MEASURE_COLUMNS,
)
REJECT_SCHEMA = f"{RECORD_SCHEMA}, rule string, reason string"

# Consumers of the reject table depend on these messages. Those for V4 and V6 to V8 are built per record.
_FIXED_REASONS = {
    "V1": "Kafka value is null",
    "V2": "invalid JSON",
    "V3": "event must be a JSON object",
    "V5": "payload must be an object",
    "V9": "event_id must be a non-empty string",
    "V10": "key must be a non-empty string",
    "V11": "key must match payload.sensor_id",
    "V12": "unsupported schema_version",
    "V13": "not a number",
    "V14": "not a number",
}
_FAST_PATH_EXTRA_FIELDS = 8
_FIELD_PATHS = (*EVENT_FIELDS, *[f"payload.{name}" for name in PAYLOAD_FIELDS])


def check_records(records: DataFrame, explain: bool = False) -> DataFrame:
    """Add the violated ``rule`` (null if valid) and the ``EVENT_COLUMNS`` (meaningful only for valid records).

    With ``explain``, also add a human-readable ``reason``. Supports batch and streaming DataFrames, and never
    fails on a malformed ``msg_value``.
    """
    fast_path_columns = (
        dict.fromkeys(["rule", "reason"] if explain else ["rule"], lit(None))
        | _fast_path_values()
    )
    return with_extracted_values(
        records,
        build_event_pattern(_FAST_PATH_EXTRA_FIELDS),
        fast_path_columns,
        _parse_and_validate(explain=explain),
    )


def with_violated_rule(records: DataFrame) -> DataFrame:
    """Add only ``rule``. Cheaper than ``check_records`` because most values need no field extraction."""
    matched = with_layout_match(records, build_event_pattern(_FAST_PATH_EXTRA_FIELDS))
    validation_result = when(~col("usual"), _parse_and_validate(explain=False))
    return with_struct_fields(matched, validation_result).drop("usual", *EVENT_COLUMNS)


def filter_valid(checked: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return checked.filter(isnull("rule")).drop("msg_value", "rule", "reason")


def filter_rejected(checked: DataFrame) -> DataFrame:
    """Return the records that failed validation."""
    return checked.filter(isnotnull("rule")).drop(*EVENT_COLUMNS)


def parse_valid_events(records: DataFrame) -> DataFrame:
    """Parse valid records into flat, typed rows without deduplicating them."""
    return filter_valid(check_records(records))


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid raw records with the violated rule and a human-readable reason."""
    unmatched = (
        with_layout_match(records, build_event_pattern(_FAST_PATH_EXTRA_FIELDS))
        .filter(~col("usual"))
        .drop("usual")
    )
    return filter_rejected(
        with_struct_fields(unmatched, _parse_and_validate(explain=True))
    )


def persist_checked_records(records: DataFrame) -> AbstractContextManager[DataFrame]:
    """Validate and persist records within a ``with`` block. Valid events keep only what the statistics need."""
    raw_if_rejected = {
        name: when(isnotnull("rule"), col(name)) for name in ("msg_key", "msg_value")
    }
    return staged(
        check_records(records, explain=True)
        .withColumns(raw_if_rejected)
        .drop("location_name", "emitted_at")
    )


def build_event_pattern(extra_fields: int = 0) -> str:
    """Build the regex for an event in the standard producer layout. Any match is a valid event."""
    text = f'"({PLAIN_TEXT})"'
    timestamp = f'"({VALID_TIMESTAMP})"'
    number = f"({PLAIN_NUMBER})"
    payload = {
        "sensor_id": r'"\2"',
        "location": text,
        "temperature_c": number,
        "humidity_pct": number,
    }
    event = {
        "event_id": text,
        "key": text,
        "event_time": timestamp,
        "emitted_at": timestamp,
        "schema_version": str(SCHEMA_VERSION),
        "payload": build_object_pattern(payload, extra_fields),
    }
    return build_object_pattern(event, extra_fields)


@cache
def _fast_path_values() -> dict[str, Column]:
    return {
        "event_id": capture_group_text(1),
        "sensor_id": capture_group_text(2),
        "location_name": capture_group_text(5),
        "event_time": capture_group(3).cast("timestamp"),
        "emitted_at": capture_group(4).cast("timestamp"),
        "temperature_c": capture_group(6).cast("double"),
        "humidity_pct": capture_group(7).cast("double"),
    }


@cache
def _parse_and_validate(explain: bool) -> Column:
    def validate(tokens: Tokens, event: Column) -> Column:
        violated_rule = _first_violated_rule(tokens, event)
        values = {name: event[name] for name in EVENT_COLUMNS}
        if not explain:
            return record(rule=violated_rule, **values)
        return bind_once(
            violated_rule,
            lambda rule: record(
                rule=rule, reason=_rejection_reason(rule, tokens), **values
            ),
        )

    return extract_json_fields(
        "msg_value",
        _FIELD_PATHS,
        lambda tokens: bind_once(_typed_values(tokens), partial(validate, tokens)),
    )


def _typed_values(tokens: Tokens) -> Column:
    def parse_measure(token: Column) -> Column:
        boolean_value = when(token == "true", 1.0).when(token == "false", 0.0)
        return coalesce(
            number_value(token), boolean_value, parse_number(string_value(token))
        )

    return record(
        event_id=string_value(tokens["event_id"]),
        sensor_id=string_value(tokens["key"]),
        location_name=string_value(tokens["location"]),
        event_time=parse_zoned_time(string_value(tokens["event_time"])),
        emitted_at=parse_zoned_time(string_value(tokens["emitted_at"])),
        **{name: parse_measure(tokens[name]) for name in MEASURE_COLUMNS},
    )


def _first_violated_rule(tokens: Tokens, event: Column) -> Column:
    def any_missing(names: tuple[str, ...]) -> Column:
        return concat(*[tokens[name] for name in names]).isNull()

    def is_null_or_empty(name: str) -> Column:
        return coalesce(event[name], lit("")) == ""

    version = tokens["schema_version"]
    violations = {
        "V1": isnull("msg_value"),
        "V2": tokens["document"].isNull(),
        "V3": ~is_object(tokens["document"]),
        "V4": any_missing(EVENT_FIELDS),
        "V5": ~is_object(tokens["payload"]),
        "V6": any_missing(PAYLOAD_FIELDS),
        "V7": event["event_time"].isNull(),
        "V8": event["emitted_at"].isNull(),
        "V9": is_null_or_empty("event_id"),
        "V10": is_null_or_empty("sensor_id"),
        "V11": tokens["sensor_id"] != tokens["key"],
        "V12": (version != "true") & ~number_value(version).eqNullSafe(SCHEMA_VERSION),
        "V13": event["temperature_c"].isNull(),
        "V14": event["humidity_pct"].isNull(),
    }
    return first_match((violations[rule], lit(rule)) for rule in RULES)


def _rejection_reason(rule: Column, tokens: Tokens) -> Column:
    def describe_missing_fields(label: str, names: tuple[str, ...]) -> Column:
        missing_names = concat_ws(
            ", ", *[when(tokens[name].isNull(), f"'{name}'") for name in sorted(names)]
        )
        return concat(lit(f"{label}: ["), missing_names, lit("]"))

    def describe_invalid_timestamp(text: Column) -> Column:
        return (
            when(text.isNull(), "timestamp must be a string")
            .when(is_naive_timestamp(text), "timestamp must include timezone")
            .otherwise("invalid timestamp")
        )

    timestamp_token = when(rule == "V7", tokens["event_time"]).otherwise(
        tokens["emitted_at"]
    )
    return (
        when(rule == "V4", describe_missing_fields("missing fields", EVENT_FIELDS))
        .when(
            rule == "V6",
            describe_missing_fields("missing payload fields", PAYLOAD_FIELDS),
        )
        .when(
            rule.isin("V7", "V8"),
            bind_once(string_value(timestamp_token), describe_invalid_timestamp),
        )
        .otherwise(
            create_map(
                *[lit(text) for pair in _FIXED_REASONS.items() for text in pair]
            )[rule]
        )
    )
