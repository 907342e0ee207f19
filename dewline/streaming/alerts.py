"""Streaming jobs for overheating alerts and per-sensor anomaly scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit, when

from dewline.functions.columns import union_by_name
from dewline.models.anomalies import score_events
from dewline.operators.contract import parse_valid_events
from dewline.operators.readings import HEAT_LIMIT_C, is_plausible_temperature
from dewline.operators.sequences import (
    SkewAwareWindow,
    max_before,
    previous_value,
    count_before,
)
from dewline.operators.windows import DEFAULT_POLICY, WindowPolicy
from dewline.schemas import ARRIVAL_ORDER
from dewline.sources.storage import cached
from dewline.sources.stores import BatchTable, CrossBatchState
from dewline.streaming.runner import StreamRun
from dewline.streaming.state import deduplicate_event_stream

CLEAR_LIMIT_C = 29.0

_ALERT_SCHEMA = (
    "sensor_id string, change_number bigint, alert_state string, event_id string, event_time timestamp, "
    "temperature_c double"
)
_SCORE_SCHEMA = "msg_partition int, msg_offset bigint, sensor_id string, event_time timestamp, score double, anomalous boolean"


def alert_on_heat(
    run: StreamRun,
    raise_above_c: float = HEAT_LIMIT_C,
    clear_below_c: float = CLEAR_LIMIT_C,
) -> DataFrame:
    """Append each sensor's alert state transitions to ``alerts``, with hysteresis between the two thresholds.

    A record is evaluated only if its event time exceeds the sensor's previous maximum, so duplicates and stale events
    cannot trigger a transition. Per-sensor state holds that maximum and the transition count, which is odd while raised.
    """
    if clear_below_c > raise_above_c:
        raise ValueError("the clearing limit must not be above the raising limit")
    alerts_table = BatchTable(run.spark, run.path("alerts"), _ALERT_SCHEMA)
    state = CrossBatchState(
        run.spark,
        run.path("alert_state"),
        "sensor_id string, clock timestamp, changes bigint",
    )
    temperature = col("temperature_c")
    transition_count = coalesce("changes", lit(0))
    alert_state = when(temperature > raise_above_c, "raised").when(
        temperature < clear_below_c, "cleared"
    )
    saved_alert_state = when(transition_count.bitwiseAND(1) == 1, "raised").otherwise(
        "cleared"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_state = state.load(batch_id)
        with cached(batch_df) as new_events:
            window = SkewAwareWindow(new_events, ["sensor_id"], ARRIVAL_ORDER)
            events_with_state = window.scan(
                new_events, newest=max_before("event_time")
            ).join(previous_state, "sensor_id", "left")
            is_stale = (col("event_time") <= greatest("clock", "newest")).eqNullSafe(
                True
            )
            candidates = events_with_state.withColumn(
                "alert_state", alert_state
            ).filter(~is_stale & isnotnull("alert_state"))
            with_last_state = window.scan(
                candidates, last_state=previous_value("alert_state")
            )
            with cached(
                with_last_state.filter(
                    col("alert_state") != coalesce("last_state", saved_alert_state)
                )
            ) as transitions:
                numbered_transitions = window.scan(transitions, earlier=count_before())
                alerts_table.append(
                    numbered_transitions.withColumn(
                        "change_number", transition_count + col("earlier") + 1
                    ),
                    batch_id,
                )

            event_times = new_events.select(
                "sensor_id", col("event_time").alias("clock")
            )
            change_numbers = alerts_table.read_batches([batch_id]).select(
                "sensor_id", col("change_number").alias("changes")
            )
            by_sensor = union_by_name(
                previous_state, event_times, change_numbers
            ).groupBy("sensor_id")
            state.save(
                by_sensor.agg(
                    F.max("clock").alias("clock"), F.max("changes").alias("changes")
                ),
                batch_id,
            )

    records = run.rows_in_order("alerts")
    events = parse_valid_events(records).select(
        "sensor_id", *ARRIVAL_ORDER, "event_id", "event_time", temperature
    )
    run.for_each_batch(
        "alerts", events.filter(is_plausible_temperature()), process_batch
    )
    run.execute()
    return alerts_table.read()


def score_live_events(
    run: StreamRun, models: DataFrame, policy: WindowPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Score each valid, unexpired, deduplicated event against its sensor's model and append it to ``scores``."""
    scores_table = BatchTable(run.spark, run.path("scores"), _SCORE_SCHEMA)
    events = deduplicate_event_stream(
        policy.assign(parse_valid_events(run.rows_in_order("scores", holds_rows=True))),
        policy,
    )
    run.for_each_batch(
        "scores",
        events,
        lambda batch_df, batch_id: scores_table.append(
            score_events(batch_df, models), batch_id
        ),
    )
    run.execute()
    return scores_table.read()
