"""Batch window aggregation: backfill from the archive and correct for late events dropped by the streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring_index

from dewline.operators.changelog import pane_encoding, with_changelog_key
from dewline.operators.contract import (
    filter_valid,
    persist_checked_records,
    filter_rejected,
)
from dewline.operators.dedup import distinct_events, deduplicate_events
from dewline.operators.limits import head
from dewline.operators.statistics import late_corrections, window_stats
from dewline.operators.windows import DEFAULT_POLICY, WindowPolicy
from dewline.schemas import ARRIVAL_ORDER
from dewline.sources.storage import store, write_table
from dewline.sources.topics import Batch, FolderTopic, Topic


def backfill(
    records: DataFrame,
    output: str,
    changelog: Topic | None = None,
    policy: WindowPolicy = DEFAULT_POLICY,
    max_records: int = 0,
) -> DataFrame:
    """Compute and return window statistics for an archive, including all late events.

    Writes ``window_stats`` (partitioned by UTC date), ``rejects`` and, unless a topic is provided, a ``changelog``
    topic under ``output``. A rerun overwrites the tables and appends to a folder topic only if the same results have
    not already been published. A positive ``max_records`` limits the input to that many records in arrival order.
    """
    with persist_checked_records(
        head(records, ARRIVAL_ORDER, max_records)
    ) as checked_df:
        write_table(filter_rejected(checked_df), f"{output}/rejects")
        stats_df = window_stats(
            deduplicate_events(policy.assign(filter_valid(checked_df))), policy
        )
        dated_stats_df = stats_df.withColumn(
            "window_date", substring_index("window_start", "T", 1)
        )
        stored_df = store(
            dated_stats_df, f"{output}/window_stats", ["window_date"]
        ).drop("window_date")
    (changelog or FolderTopic(f"{output}/changelog")).publish(
        stored_df, pane_encoding(), Batch.of("backfill", stored_df)
    )
    return stored_df


def publish_corrections(
    records: DataFrame,
    output: str,
    changelog: Topic | None = None,
    policy: WindowPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Recompute windows that dropped expired events, write the results to ``corrections`` and publish them."""
    corrections = store(
        with_changelog_key(late_corrections(distinct_events(records, policy), policy)),
        f"{output}/corrections",
    )
    changelog = changelog or FolderTopic(f"{output}/changelog")
    changelog.publish(
        corrections, pane_encoding(), Batch.of("corrections", corrections)
    )
    return corrections
