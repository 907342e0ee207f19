"""Event deduplication.

The deduplication key is the sensor, window and event id. Ids are reused when a producer restarts, so the same id
for another sensor or window is a different event. The first arrival is kept even if its duplicates differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, struct

from dewline.functions.times import micros_between
from dewline.operators.contract import parse_valid_events
from dewline.operators.selection import first_per_key
from dewline.operators.sequences import SkewAwareWindow, first_value, count_before
from dewline.operators.windows import DEFAULT_POLICY, WINDOW_KEY, WindowPolicy
from dewline.schemas import ARRIVAL_ORDER, MEASURE_COLUMNS, POSITION_COLUMNS
from dewline.sources.storage import materialize

# The id comes first because it is the most selective column, which shortens sort comparisons.
EVENT_KEY = ("event_id", *WINDOW_KEY)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first arrival of each event. Expects valid events with a ``window_start`` column."""
    return first_per_key(events, EVENT_KEY, ARRIVAL_ORDER)


def distinct_events(
    records: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Parse raw records and keep the first arrival of each valid event, regardless of lateness."""
    return deduplicate_events(policy.assign(parse_valid_events(records)))


def find_duplicates(events: DataFrame) -> DataFrame:
    """Return the rows that ``deduplicate_events`` drops, with the retained record's position and a conflict flag."""
    value_columns = ("event_time", *MEASURE_COLUMNS)
    arrivals = materialize(events.select(*EVENT_KEY, *ARRIVAL_ORDER, *value_columns))
    ranked = SkewAwareWindow(arrivals, EVENT_KEY, ARRIVAL_ORDER).scan(
        arrivals,
        earlier=count_before(),
        kept=first_value(struct(*ARRIVAL_ORDER, *value_columns)),
    )
    return ranked.filter(col("earlier") > 0).select(
        *POSITION_COLUMNS,
        *WINDOW_KEY,
        "event_id",
        (col("earlier") + 1).alias("copy_number"),
        col("kept.msg_partition").alias("kept_partition"),
        col("kept.msg_offset").alias("kept_offset"),
        micros_between("kept.appended_at", "appended_at").alias("gap_us"),
        greatest(*[col(name) != col(f"kept.{name}") for name in value_columns]).alias(
            "conflicting"
        ),
    )


def find_reused_ids(events: DataFrame) -> DataFrame:
    """Find ids shared by multiple distinct events, with usage counts within and across sensors."""
    per_sensor = events.groupBy("event_id", "sensor_id").agg(
        count("*").alias("count"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
    )
    per_id = per_sensor.groupBy("event_id").agg(
        F.sum("count").alias("uses"),
        count("*").alias("sensors"),
        F.max("count").alias("max_uses_per_sensor"),
        F.min("first").alias("first_event_time"),
        F.max("last").alias("last_event_time"),
    )
    return per_id.filter(col("uses") > 1)
