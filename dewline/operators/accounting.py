"""Count records by their outcome in the streaming job: rejected, expired, duplicate or counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from dewline.functions.columns import first_match, sum_if, total
from dewline.functions.documents import decode_utf8
from dewline.functions.times import MINUTE_S, floor_time
from dewline.operators.contract import RULES
from dewline.operators.windows import DEFAULT_POLICY, WINDOW_KEY, WindowPolicy
from dewline.schemas import ARRIVAL_ORDER


def count_outcomes(
    validated: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return a (``measure``, ``total``) row for each outcome, for records read and for windows published."""
    window_counts = (
        _count_records(validated, policy)
        .groupBy("rule", "live", *WINDOW_KEY)
        .agg(F.sum("records").alias("records"), count("*").alias("events"))
    )
    is_live = col("live")
    totals = window_counts.agg(
        *_records_per_rule(),
        sum_if(isnull("rule") & ~is_live, "records").alias("expired"),
        sum_if(is_live, col("records") - col("events")).alias("duplicate"),
        sum_if(is_live, "events").alias("counted"),
        total("records").alias("read"),
        count_if(is_live).alias("windows"),
    )
    return totals.unpivot([], totals.columns, "measure", "total")


def count_outcomes_per_sensor(
    validated: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each sensor's outcome counts and most violated rule. Rejects are attributed by message key."""
    is_live = col("live")
    is_late = col("first_arrival") >= policy.end()
    sensor_counts = (
        _count_records(validated, policy)
        .groupBy("sensor_id")
        .agg(
            F.sum("records").alias("records"),
            sum_if(isnotnull("rule"), "records").alias("rejected"),
            sum_if(isnull("rule") & ~is_live, "records").alias("expired"),
            sum_if(is_live, col("records") - 1).alias("duplicates"),
            count_if(is_live & is_late).alias("late"),
            count_if(is_live & ~is_late).alias("on_time"),
            *_records_per_rule(),
        )
    )
    top_rule = first_match((col(rule) == col("most"), lit(rule)) for rule in RULES)
    with_max_count = sensor_counts.withColumn("most", nullif(greatest(*RULES), lit(0)))
    return with_max_count.withColumn("top_rule", top_rule).drop("most", *RULES)


def count_landed_per_minute(events: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return valid and rejected record counts and the offset range per partition and arrival minute."""
    valid_records = events.select(*ARRIVAL_ORDER, lit(True).alias("valid"))
    all_records = valid_records.unionByName(
        rejects.select(*ARRIVAL_ORDER, lit(False).alias("valid"))
    )
    return all_records.groupBy(
        "msg_partition", floor_time("appended_at", MINUTE_S).alias("arrival_minute")
    ).agg(
        count_if("valid").alias("valid_records"),
        count_if(~col("valid")).alias("rejected_records"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def _count_records(validated: DataFrame, policy: WindowPolicy) -> DataFrame:
    """Count ``live`` (valid and unexpired) records per event, and all others per sensor and rule.

    Once a record is expired, so are its later duplicates, so an event's first live record is its first arrival.
    """
    is_valid = isnull("rule")
    flagged = policy.assign(validated).withColumn("live", is_valid & ~policy.expired())
    sensor_id = when(is_valid, col("sensor_id")).otherwise(decode_utf8("msg_key"))
    event_key_cols = [
        when(col("live"), col(name)).alias(name)
        for name in ("window_start", "event_id")
    ]
    return flagged.groupBy(
        sensor_id.alias("sensor_id"), "rule", "live", *event_key_cols
    ).agg(count("*").alias("records"), F.min("appended_at").alias("first_arrival"))


def _records_per_rule() -> list[Column]:
    return [sum_if(col("rule") == rule, "records").alias(rule) for rule in RULES]
