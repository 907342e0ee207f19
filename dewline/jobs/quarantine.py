"""Quarantine invalid records and replay those that can be repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from dewline.operators.contract import filter_valid, get_rejected_records
from dewline.operators.rejects import repair_and_revalidate
from dewline.schemas import ARRIVAL_ORDER, POSITION_COLUMNS
from dewline.sources.storage import materialize, store, write_table
from dewline.sources.topics import Batch, Encoding, FolderTopic, Topic


def quarantine(records: DataFrame, output: str) -> DataFrame:
    """Write every invalid record, with its failed rule and reason, to ``rejects``. A rerun overwrites the table."""
    return store(get_rejected_records(records), f"{output}/rejects")


def recover(rejects: DataFrame, output: str, topic: Topic | None = None) -> DataFrame:
    """Publish rejects that pass validation after repair, and return them parsed, with their ``original_rule``.

    The topic defaults to ``recovered`` under ``output``. Records that are still invalid are written unchanged to
    ``remaining_rejects``.
    """
    revalidated_df = materialize(repair_and_revalidate(rejects))
    invalid_df = revalidated_df.filter(isnotnull("rule")).select(
        *POSITION_COLUMNS, "appended_at", "msg_key", "original.*"
    )
    write_table(invalid_df, f"{output}/remaining_rejects")
    encoding = Encoding(col("sensor_id"), col("msg_value"), col("appended_at"))
    topic = topic or FolderTopic(f"{output}/recovered")
    valid_df = revalidated_df.filter(isnull("rule"))
    topic.publish(
        valid_df, encoding, Batch.of("recovered", valid_df), order_by=ARRIVAL_ORDER
    )
    return (
        filter_valid(revalidated_df)
        .withColumn("original_rule", col("original.rule"))
        .drop("original")
    )
