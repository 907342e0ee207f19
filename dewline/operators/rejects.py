"""Process quarantined records: repair known producer errors and sample the rest for manual review."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    count,
    least,
    lit,
    sha2,
    struct,
)

from dewline.functions.mending import repair_event
from dewline.operators.contract import check_records
from dewline.operators.selection import top_per_group
from dewline.schemas import POSITION_COLUMNS


def repair_and_revalidate(rejects: DataFrame) -> DataFrame:
    """Repair each rejected record's value and revalidate it against all rules.

    Repairs cover a leading byte-order mark, a timestamp missing only its ``Z``, a version written as a string, and
    decimal commas; no other byte changes. The ``original`` struct holds the previous value, rule and reason.
    """

    def repair_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [value and repair_event(value) for value in values.to_pylist()], pa.binary()
        )

    with_original = rejects.withColumn(
        "original", struct("msg_value", "rule", "reason")
    ).drop("rule", "reason")
    return check_records(
        with_original.withColumn(
            "msg_value", arrow_udf(repair_batch, "binary")("msg_value")
        )
    )


def sample_rejects(
    rejects: DataFrame, samples_per_rule: int = 20, seed: int = 42
) -> DataFrame:
    """Take a deterministic sample stratified by rule, weighting each row by the number of rejects it represents.

    Rows are selected by a hash of their log position, so the sample is independent of row order. Reads ``rejects`` twice.
    """
    sample_hash = sha2(
        concat_ws(
            ":",
            lit(str(seed)),
            *[col(name).cast("string") for name in POSITION_COLUMNS],
        ),
        256,
    )
    sampled = top_per_group(
        rejects.select(*POSITION_COLUMNS, "rule", sample_hash.alias("draw")),
        ["rule"],
        ["draw"],
        samples_per_rule,
    )
    # Safe to broadcast: at most one row for each of the contract's fourteen rules.
    rule_totals = broadcast(rejects.groupBy("rule").agg(count("*").alias("rule_total")))
    weight = col("rule_total") / least("rule_total", lit(samples_per_rule))
    return sampled.join(rule_totals, "rule").select(
        *POSITION_COLUMNS, "rule", "place", "rule_total", weight.alias("weight")
    )
