"""Profile raw records, whether or not they satisfy the event contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnull,
    length,
    lit,
    transform,
    when,
)

from dewline.functions.columns import bind_once, record, with_struct_fields
from dewline.functions.documents import (
    restore_field_name,
    json_type,
    object_entries,
    parse_json_document,
    decode_utf8,
)
from dewline.functions.layouts import with_layout_match
from dewline.operators.contract import build_event_pattern
from dewline.schemas import (
    EVENT_FIELDS,
    MEASURE_COLUMNS,
    PAYLOAD_FIELDS,
    POSITION_COLUMNS,
)

_CONTRACT_SCOPES = {"event": EVENT_FIELDS, "payload": PAYLOAD_FIELDS}
# JSON types of the non-string fields in the standard producer layout.
_EXPECTED_TYPES = {
    "payload": "object",
    "schema_version": "number",
    **dict.fromkeys(MEASURE_COLUMNS, "number"),
}


def profile_values(records: DataFrame) -> DataFrame:
    """Return the parse status, JSON type, field count and size of each record's value."""

    def profile_document(document: Column) -> Column:
        status = (
            when(document.isNotNull(), "ok")
            .when(isnull("msg_value"), "null_value")
            .when(decode_utf8("msg_value").isNull(), "not_utf8")
            .otherwise("not_json")
        )
        return record(
            status=status,
            json_type=json_type(document),
            field_count=array_size(object_entries(document)),
        )

    fast_path_profile = record(
        status=lit("ok"), json_type=lit("object"), field_count=lit(len(EVENT_FIELDS))
    )
    profile = when(col("usual"), fast_path_profile).otherwise(
        bind_once(parse_json_document(decode_utf8("msg_value")), profile_document)
    )
    return with_struct_fields(
        with_layout_match(records, build_event_pattern()), profile
    ).select(
        *POSITION_COLUMNS,
        "status",
        "json_type",
        "field_count",
        length("msg_value").cast("bigint").alias("value_bytes"),
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Count top-level and payload fields by name and JSON type, with when each was first and last seen."""

    def extract_fields(document: Column, scope: str, path: str) -> Column:
        def describe_field(entry: Column) -> Column:
            return record(
                scope=lit(scope),
                field_name=entry["key"],
                json_type=json_type(entry["value"]),
            )

        return coalesce(
            transform(object_entries(document, path), describe_field), array()
        )

    def infer_schema(document: Column) -> Column:
        fields = concat(
            extract_fields(document, "event", "$"),
            extract_fields(document, "payload", "$.payload"),
        )
        text = decode_utf8("msg_value")
        return transform(
            fields,
            lambda field: field.withField(
                "field_name", restore_field_name(field["field_name"], text)
            ),
        )

    expected_schema = array(
        *[
            record(
                scope=lit(scope),
                field_name=lit(name),
                json_type=lit(_EXPECTED_TYPES.get(name, "string")),
            )
            for scope, names in _CONTRACT_SCOPES.items()
            for name in names
        ]
    )
    # Aggregate by schema first, so only the few distinct schemas are exploded into fields.
    inferred_schema = when(
        ~col("usual"),
        bind_once(parse_json_document(decode_utf8("msg_value")), infer_schema),
    )
    per_schema = (
        with_struct_fields(
            with_layout_match(records, build_event_pattern()),
            record(shape=inferred_schema),
        )
        .groupBy("shape")
        .agg(
            count("*").alias("records"),
            F.min("appended_at").alias("first"),
            F.max("appended_at").alias("last"),
        )
    )
    field_name = col("field_name")
    in_contract = when(
        col("scope") == "event", field_name.isin(*EVENT_FIELDS)
    ).otherwise(field_name.isin(*PAYLOAD_FIELDS))
    return (
        per_schema.select("*", inline(coalesce("shape", expected_schema)))
        .groupBy("scope", "field_name", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("in_contract", in_contract)
    )
