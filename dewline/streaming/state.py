"""Stateful operators backed by Spark's state store, with state evicted by arrival time.

An event-time watermark would let one sensor with a fast clock close every window in the fleet. Instead, the
watermark tracks arrival time, and state is keyed by the timestamp after which it can no longer change.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnotnull, struct

from dewline.functions.times import DAY_S, add_seconds
from dewline.operators.dedup import EVENT_KEY
from dewline.operators.windows import WindowPolicy
from dewline.schemas import ARRIVAL_ORDER, MEASURE_COLUMNS

logger = logging.getLogger(__name__)

EVICTION_TIME_COLUMN = "release_at"
READER_LAG_SETTING = "spark.dewline.maxReaderLag"
FAIL_ON_LOSS_SETTING = "spark.dewline.failOnDataLoss"
MAX_UPLOAD_DELAY_S = DAY_S


def get_max_reader_lag(spark: SparkSession) -> str:
    """Return how far, in arrival time, a partition or new file may lag behind the data already read."""
    return spark.conf.get(READER_LAG_SETTING, "10 seconds")


def fail_on_data_loss(spark: SparkSession, num_dropped: int) -> None:
    """Fail the batch if unexpired rows were dropped because their state had already been evicted.

    Logs a warning instead if ``FAIL_ON_LOSS_SETTING`` is false.
    """
    if not num_dropped:
        return
    message = (
        f"{num_dropped} or more unexpired rows were read after their state had been released. Run the job again in a new "
        f"output folder, with a greater {READER_LAG_SETTING} if its input keeps coming out of order, or set "
        f"{FAIL_ON_LOSS_SETTING} to false to go on without those rows."
    )
    if spark.conf.get(FAIL_ON_LOSS_SETTING, "true").lower() != "false":
        raise RuntimeError(message)
    logger.warning(message)


def with_arrival_watermark(df: DataFrame, arrival_column: str) -> DataFrame:
    return df.withWatermark(arrival_column, get_max_reader_lag(df.sparkSession))


def with_eviction_time(
    watermarked_df: DataFrame, arrival_column: str, eviction_time: Column
) -> DataFrame:
    """Add ``EVICTION_TIME_COLUMN``. State grouped by it is evicted once the arrival watermark passes ``eviction_time``.

    Spark identifies the eviction column by its watermark metadata, so that metadata is moved from ``arrival_column``
    to the new column.
    """
    watermark_metadata = watermarked_df.schema[arrival_column].metadata
    return watermarked_df.withColumn(
        arrival_column, add_seconds(arrival_column, 0)
    ).select(
        "*", eviction_time.alias(EVICTION_TIME_COLUMN, metadata=watermark_metadata)
    )


def first_arrival() -> Column:
    """Aggregate the position, time and measures of an event's first arrival into the struct ``first``."""
    return F.min(struct(*ARRIVAL_ORDER, "event_time", *MEASURE_COLUMNS)).alias("first")


def deduplicate_event_stream(events: DataFrame, policy: WindowPolicy) -> DataFrame:
    """Emit the first arrival of each unexpired event once. Expects valid events with a ``window_start`` column.

    ``dropDuplicates`` would keep whichever duplicate a task reads first. An aggregation keeps the true first arrival
    but re-emits it whenever a duplicate arrives, so the output is filtered to events first seen in the current batch.
    Requires update output mode.
    """
    watermarked_df = with_arrival_watermark(events, "appended_at")
    unexpired_df = with_eviction_time(
        watermarked_df, "appended_at", policy.expiry()
    ).filter(~policy.expired())
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    timestamped_df = unexpired_df.withColumn("batch_time", current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    first_arrivals = timestamped_df.groupBy(*EVENT_KEY, EVICTION_TIME_COLUMN).agg(
        first_arrival(), is_new.alias("is_new")
    )
    return first_arrivals.filter("is_new").select(
        *EVENT_KEY, EVICTION_TIME_COLUMN, "first.*"
    )


def deduplicate_on_time_uploads(readings: DataFrame) -> DataFrame:
    """Return deduplicated readings that have a sensor ID and were uploaded within ``MAX_UPLOAD_DELAY_S`` of event time."""
    is_on_time = col("event_time").between(
        add_seconds("emitted_at", -MAX_UPLOAD_DELAY_S), col("emitted_at")
    )
    valid_df = readings.filter(isnotnull("sensor_id") & is_on_time)
    return with_arrival_watermark(valid_df, "emitted_at").dropDuplicates(
        ["reading_id", "emitted_at"]
    )
