"""Record formats and input table schemas."""

SCHEMA_VERSION = 1

# Required fields in version 1 of the event schema.
EVENT_FIELDS = (
    "event_id",
    "key",
    "event_time",
    "emitted_at",
    "schema_version",
    "payload",
)
PAYLOAD_FIELDS = ("sensor_id", "location", "temperature_c", "humidity_pct")

# Fields of a published aggregate, in serialization order.
AGGREGATE_FIELDS = {
    "sensor_id": "string",
    "window_start": "string",
    "window_end": "string",
    "count": "bigint",
    "avg_temperature_c": "double",
    "max_temperature_c": "double",
    "avg_humidity_pct": "double",
    "schema_version": "int",
}
AGGREGATE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in AGGREGATE_FIELDS.items()
)

# The topic record schema, its unique key, and the two sort orders used to read topics.
RECORD_SCHEMA = "msg_partition int, msg_offset bigint, appended_at timestamp, msg_key binary, msg_value binary"
POSITION_COLUMNS = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("appended_at", "msg_partition", "msg_offset")
LOG_ORDER = ("msg_offset", "msg_partition")
# Arrival order of logger readings.
UPLOAD_ORDER = ("emitted_at", "reading_id")

MEASURE_COLUMNS = ("temperature_c", "humidity_pct")
STATISTIC_COLUMNS = ("avg_temperature_c", "max_temperature_c", "avg_humidity_pct")

TABLE_SCHEMAS = {
    "event_log": RECORD_SCHEMA,
    "aggregate_log": RECORD_SCHEMA,
    "sensor_readings": (
        "reading_id bigint, sensor_id string, location_name string, event_time timestamp, "
        "emitted_at timestamp, temperature_c double, humidity_pct double"
    ),
    "aggregate_store": (
        "sensor_id string, window_start string, window_end string, event_count bigint, "
        "avg_temperature_c double, max_temperature_c double, avg_humidity_pct double, schema_version int"
    ),
    "window_partials": (
        "partial_id bigint, sensor_id string, window_start timestamp, event_count bigint, "
        "temperature_sum double, temperature_max double, humidity_sum double"
    ),
    "sensor_registry": "sensor_id string, location_name string, interval_s int",
    "sensor_inspections": (
        "inspection_id bigint, sensor_id string, inspected_at timestamp, "
        "reference_temperature_c double, faulty boolean"
    ),
}
