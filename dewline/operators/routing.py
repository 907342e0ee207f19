"""Analysis of record distribution across a topic's keys and partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    length,
    lit,
    min_by,
    struct,
    when,
)

from dewline.functions.columns import record, sum_if, total
from dewline.functions.times import floor_time
from dewline.operators.sequences import SkewAwareWindow, max_before, count_before
from dewline.schemas import ARRIVAL_ORDER, LOG_ORDER
from dewline.sources.storage import materialize


def compute_partition_load(records: DataFrame) -> DataFrame:
    """Compute each partition's record, byte and key counts, hottest key and peak rate. Values are not parsed."""
    has_key = isnotnull("msg_key")
    count = col("count")
    per_key = records.groupBy("msg_partition", "msg_key").agg(
        F.count("*").alias("count"), F.sum(length("msg_value")).alias("bytes")
    )
    per_partition = per_key.groupBy("msg_partition").agg(
        F.sum(count).alias("records"),
        total("bytes").alias("value_bytes"),
        sum_if(~has_key, count).alias("keyless"),
        F.count("msg_key").alias("distinct_keys"),
        F.min(
            when(has_key, record(rank=-count, key_hex=F.hex("msg_key"), records=count))
        ).alias("top"),
    )
    per_second = records.groupBy("msg_partition", floor_time("appended_at", 1)).count()
    peak_rates = per_second.groupBy("msg_partition").agg(
        F.max(count).alias("peak_per_second")
    )
    return per_partition.join(peak_rates, "msg_partition").select(
        "msg_partition",
        "records",
        (col("records") / records.select(F.count("*")).scalar()).alias("record_share"),
        "value_bytes",
        "keyless",
        "distinct_keys",
        col("top.key_hex").alias("top_key_hex"),
        coalesce("top.records", lit(0)).alias("top_key_records"),
        "peak_per_second",
    )


def find_hot_keys(records: DataFrame, min_share_pct: float = 1.0) -> DataFrame:
    """Find keys that account for at least ``min_share_pct`` percent of the keyed records.

    Counts are exact. Each task shuffles one row per distinct key, so an approximate sketch is unnecessary.
    """
    key_counts = records.filter(isnotnull("msg_key")).groupBy("msg_key").count()
    total_records = key_counts.select(F.sum("count")).scalar()
    with_total = key_counts.select(
        F.hex("msg_key").alias("key_hex"),
        col("count").alias("record_estimate"),
        total_records.alias("total_records"),
    )
    return with_total.filter(
        col("record_estimate") * 100 >= col("total_records") * min_share_pct
    )


def audit_sensor_routing(events: DataFrame) -> DataFrame:
    """Count each sensor's valid records that are outside its main partition, incorrectly keyed or out of order."""
    key_mismatch = ~col("msg_key").eqNullSafe(col("sensor_id").cast("binary"))
    arrivals = materialize(
        events.select(
            "sensor_id", *ARRIVAL_ORDER, "event_time", key_mismatch.alias("wrong_key")
        )
    )
    with_max_event_time = SkewAwareWindow(arrivals, ["sensor_id"], ARRIVAL_ORDER).scan(
        arrivals, newest=max_before("event_time")
    )
    per_sensor_partition = with_max_event_time.groupBy(
        "sensor_id", "msg_partition"
    ).agg(
        F.count("*").alias("count"),
        count_if("wrong_key").alias("wrong_key"),
        count_if(col("event_time") < col("newest")).alias("out_of_order"),
    )
    return per_sensor_partition.groupBy("sensor_id").agg(
        F.sum("count").alias("records"),
        F.count("*").alias("partition_count"),
        min_by("msg_partition", struct(-col("count"), "msg_partition")).alias(
            "home_partition"
        ),
        (F.sum("count") - F.max("count")).alias("stray_records"),
        F.sum("wrong_key").alias("wrong_key_records"),
        F.sum("out_of_order").alias("out_of_order_records"),
    )


def with_sensor_position(records: DataFrame) -> DataFrame:
    """Add ``sensor_position``, a 1-based row number per sensor in offset order."""
    materialized = materialize(records)
    ranked = SkewAwareWindow(materialized, ["sensor_id"], LOG_ORDER).scan(
        materialized, sensor_position=count_before()
    )
    return ranked.withColumn("sensor_position", col("sensor_position") + 1)
