"""Command-line interface with one subcommand per job, plus ``query`` for named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.jobs import aggregation, curation, publishing, quarantine, summaries
from dewline.jobs.incremental import IncrementalStats
from dewline.jobs.retention import WindowArchive
from dewline.models.anomalies import fit_sensor_baselines
from dewline.operators.changelog import decode_first_records, get_results_as_of
from dewline.operators.contract import REJECT_SCHEMA
from dewline.operators.envelopes import DEFAULT_SEED
from dewline.operators.readings import HEAT_LIMIT_C
from dewline.operators.windows import DEFAULT_POLICY, WindowPolicy
from dewline.plans.catalog import named_queries
from dewline.schemas import RECORD_SCHEMA, TABLE_SCHEMAS
from dewline.session import STARTUP_SETTINGS, configure
from dewline.sources.files import UploadFolder
from dewline.sources.storage import Folder, write_table
from dewline.sources.tables import read_with_table_schema
from dewline.sources.topics import DEFAULT_PARTITIONS, Topic, open_topic
from dewline.streaming import (
    alerts,
    audit,
    flow,
    landing,
    live,
    panes,
    serving,
    uploads,
)
from dewline.streaming.metrics import ProgressTable
from dewline.streaming.runner import DRAIN, Schedule, StreamRun

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise argparse.ArgumentTypeError(
            "give the time with its zone, like 2025-01-31T08:05:00Z"
        )
    return timestamp


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_TOPIC_HELP = "a folder or kafka://host:port/topic"
_OPTIONS = {
    "input": {
        "required": True,
        "help": f"a Parquet table, or for records {_TOPIC_HELP}",
    },
    "output": {
        "required": True,
        "help": "the folder for the job's tables and checkpoints",
    },
    "topic": {
        "help": f"where to publish, {_TOPIC_HELP} (default: a folder in the output)"
    },
    "partitions": {
        "type": int,
        "default": DEFAULT_PARTITIONS,
        "help": "how many partitions a folder topic has",
    },
    "broker-option": {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "an option of Spark's Kafka connector, such as maxOffsetsPerTrigger=100000; may be repeated",
    },
    "at": {
        "type": _parse_timestamp,
        "required": True,
        "help": "an instant, like 2025-01-31T08:05:00Z",
    },
    "window": {
        "type": int,
        "default": DEFAULT_POLICY.window_s,
        "help": "window length in seconds",
    },
    "lateness": {
        "type": int,
        "default": DEFAULT_POLICY.lateness_s,
        "help": "allowed lateness in seconds",
    },
    "continuous": {
        "action": "store_true",
        "help": "keep following the input instead of draining it",
    },
    "interval": {
        "type": float,
        "default": DRAIN.interval_s,
        "help": "seconds between batches when continuous",
    },
    "max-seconds": {
        "type": float,
        "default": 0,
        "help": "stop reading after this long; 0 means never",
    },
    "max-records": {
        "type": int,
        "default": 0,
        "help": "take only this many; 0 means all",
    },
    "seed": {"type": int, "default": DEFAULT_SEED, "help": "the seed of the event ids"},
    "metrics": {
        "action": "store_true",
        "help": "record each batch in the table metrics",
    },
    "store": {"required": True, "help": "the serving table to start from"},
    "registry": {"required": True, "help": "the table of installed sensors"},
    "inspections": {"required": True, "help": "the table of spot checks"},
    "models": {"required": True, "help": "the table that learn-normal wrote"},
    "raise-above": {
        "type": float,
        "default": HEAT_LIMIT_C,
        "help": "degrees above which an alert is raised",
    },
    "clear-below": {
        "type": float,
        "default": alerts.CLEAR_LIMIT_C,
        "help": "degrees below which it is cleared",
    },
    "name": {
        "required": True,
        "choices": list(named_queries()),
        "metavar": "QUERY",
        "help": "one of %(choices)s",
    },
}
_WINDOW_OPTIONS = ("window", "lateness")
_STREAMING_OPTIONS = ("continuous", "interval", "max-seconds", "max-records")

_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="dewline", description="Sensor event analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in ("input", "output", "broker-option", *options):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dewline").setLevel(logging.INFO)
    args.run(
        configure(
            SparkSession.builder.appName("dewline")
            .config(map=STARTUP_SETTINGS)
            .getOrCreate()
        ),
        args,
    )


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _policy(args: Namespace) -> WindowPolicy:
    return WindowPolicy(args.window, args.lateness)


def _read_input_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return _open_topic(args, args.input).read(spark)


def _open_topic(args: Namespace, location: str) -> Topic:
    return open_topic(
        location,
        dict(args.broker_option),
        getattr(args, "partitions", DEFAULT_PARTITIONS),
    )


def _open_output_topic(args: Namespace, default: str = "changelog") -> Topic:
    return _open_topic(args, args.topic or f"{args.output}/{default}")


@contextmanager
def _run_stream(
    spark: SparkSession, args: Namespace, table: str = "event_log"
) -> Iterator[StreamRun]:
    source = (
        _open_topic(args, args.input)
        if TABLE_SCHEMAS[table] == RECORD_SCHEMA
        else UploadFolder(args.input, TABLE_SCHEMAS[table])
    )
    schedule = Schedule(
        args.continuous, args.interval, args.max_seconds, args.max_records
    )
    yield (run := StreamRun(spark, source, args.output, schedule))
    logger.info("stopped by: %s", run.stopped_by)


@_register_command("publish", "topic", "partitions", "seed", "max-records")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish logger readings as events."""
    readings = read_with_table_schema(spark, args.input, "sensor_readings")
    publishing.publish_events(
        readings,
        args.output,
        _open_output_topic(args, "events"),
        args.seed,
        args.max_records,
    )


@_register_command("live", "topic", "metrics", *_WINDOW_OPTIONS, *_STREAMING_OPTIONS)
def _live(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the event stream into a changelog of window statistics."""
    with _run_stream(spark, args) as run:
        on_progress = ProgressTable(run).record if args.metrics else None
        logger.info(
            "in all: %s",
            dict(
                live.aggregate_live(
                    run, _open_output_topic(args), _policy(args), on_progress
                ).counts
            ),
        )


@_register_command("live-audited", "topic", *_WINDOW_OPTIONS, *_STREAMING_OPTIONS)
def _live_audited(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the event stream, and list every duplicate and expired record."""
    with _run_stream(spark, args) as run:
        audit.aggregate_and_list_dropped(run, _open_output_topic(args), _policy(args))


@_register_command("consume", *_STREAMING_OPTIONS)
def _consume(spark: SparkSession, args: Namespace) -> None:
    """Consume the changelog and decode every pane into a table."""
    with _run_stream(spark, args, "aggregate_log") as run:
        landing.land_panes(run)


@_register_command("head", "max-records")
def _head(spark: SparkSession, args: Namespace) -> None:
    """Decode the first changelog records into the messages table."""
    write_table(
        decode_first_records(_read_input_records(spark, args), args.max_records),
        f"{args.output}/messages",
    )


@_register_command("flow", "seed", *_WINDOW_OPTIONS)
def _flow(spark: SparkSession, args: Namespace) -> None:
    """Publish readings, aggregate them and write the current results."""
    results = flow.run_whole_flow(
        read_with_table_schema(spark, args.input, "sensor_readings"),
        args.output,
        args.seed,
        _policy(args),
    )
    write_table(results, f"{args.output}/current_results")


@_register_command("backfill", "topic", "max-records", *_WINDOW_OPTIONS)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild window statistics from an event archive, optionally limited to its first records."""
    aggregation.backfill(
        _read_input_records(spark, args),
        args.output,
        _open_output_topic(args),
        _policy(args),
        args.max_records,
    )


@_register_command("incremental", *_WINDOW_OPTIONS)
def _incremental(spark: SparkSession, args: Namespace) -> None:
    """Merge an archive's new records into the stored window statistics."""
    IncrementalStats(spark, args.output, _policy(args)).run(
        _read_input_records(spark, args)
    )


@_register_command("correct", "topic", *_WINDOW_OPTIONS)
def _correct(spark: SparkSession, args: Namespace) -> None:
    """Publish corrected results for windows that dropped expired events."""
    aggregation.publish_corrections(
        _read_input_records(spark, args),
        args.output,
        _open_output_topic(args),
        _policy(args),
    )


@_register_command("quarantine")
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write an archive's invalid records with their rejection reasons."""
    quarantine.quarantine(_read_input_records(spark, args), args.output)


@_register_command("recover", "topic")
def _recover(spark: SparkSession, args: Namespace) -> None:
    """Repair the records in a reject table and publish those that become valid."""
    quarantine.recover(
        spark.read.schema(REJECT_SCHEMA).parquet(args.input),
        args.output,
        _open_output_topic(args, "recovered"),
    )


@_register_command("republish", "topic")
def _republish(spark: SparkSession, args: Namespace) -> None:
    """Seed a changelog from the serving table."""
    publishing.seed_changelog(
        read_with_table_schema(spark, args.input, "aggregate_store"),
        args.output,
        _open_output_topic(args),
    )


@_register_command("rekey", "topic", "partitions")
def _rekey(spark: SparkSession, args: Namespace) -> None:
    """Copy valid events to a topic keyed by sensor id."""
    publishing.rekey_events(
        _read_input_records(spark, args),
        args.output,
        _open_output_topic(args, "events"),
    )


@_register_command("retire", "at")
def _retire(spark: SparkSession, args: Namespace) -> None:
    """Move windows that end by a cutoff time to the archive table and delete their keys from the input changelog."""
    WindowArchive(spark, f"{args.output}/archive").retire(
        _open_topic(args, args.input), args.at
    )


@_register_command("as-of", "at")
def _as_of(spark: SparkSession, args: Namespace) -> None:
    """Write a point-in-time snapshot of the changelog's results to the results_as_of table."""
    write_table(
        get_results_as_of(_read_input_records(spark, args), args.at),
        f"{args.output}/results_as_of",
    )


@_register_command("curate", "inspections")
def _curate(spark: SparkSession, args: Namespace) -> None:
    """Quarantine faulty readings and calibrate valid ones against technician spot checks."""
    inspections = read_with_table_schema(spark, args.inspections, "sensor_inspections")
    curation.curate(
        read_with_table_schema(spark, args.input, "sensor_readings"),
        inspections,
        args.output,
    )


@_register_command("compact")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact an archived changelog to the latest record per key and write a savings report."""
    if Folder(spark, f"{args.output}/compacted").contains(args.input):
        raise SystemExit(
            "the result would replace its own input; choose another output folder"
        )
    archive = read_with_table_schema(spark, args.input, "aggregate_log")
    write_table(
        publishing.compact_archive(archive, args.output), f"{args.output}/savings"
    )


@_register_command("rollup")
def _rollup(spark: SparkSession, args: Namespace) -> None:
    """Roll up per-minute partial aggregates to hourly and daily statistics."""
    summaries.roll_up_partials(
        read_with_table_schema(spark, args.input, "window_partials"), args.output
    )


@_register_command("land", *_STREAMING_OPTIONS)
def _land(spark: SparkSession, args: Namespace) -> None:
    """Ingest the event stream as typed events and rejected records."""
    with _run_stream(spark, args) as run:
        landing.land_records(run)


@_register_command("deduplicate", *_WINDOW_OPTIONS, *_STREAMING_OPTIONS)
def _deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate and ingest valid, unexpired events."""
    with _run_stream(spark, args) as run:
        landing.land_distinct_events(run, _policy(args))


@_register_command("closed-windows", *_WINDOW_OPTIONS, *_STREAMING_OPTIONS)
def _closed_windows(spark: SparkSession, args: Namespace) -> None:
    """Append one final result per window."""
    with _run_stream(spark, args) as run:
        live.emit_closed_windows(run, _policy(args))


@_register_command("event-panes", "topic", *_WINDOW_OPTIONS, *_STREAMING_OPTIONS)
def _event_panes(spark: SparkSession, args: Namespace) -> None:
    """Publish a pane after every event and at each window's end."""
    with _run_stream(spark, args) as run:
        panes.publish_event_panes(run, _open_output_topic(args), _policy(args))


@_register_command("sensor-clock", "topic", *_WINDOW_OPTIONS, *_STREAMING_OPTIONS)
def _aggregate_with_sensor_watermarks(spark: SparkSession, args: Namespace) -> None:
    """Aggregate events using per-sensor watermarks to determine lateness."""
    with _run_stream(spark, args) as run:
        panes.aggregate_by_sensor_clock(run, _open_output_topic(args), _policy(args))


@_register_command("upsert", "store", *_STREAMING_OPTIONS)
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert changelog results into a serving table."""
    with _run_stream(spark, args, "aggregate_log") as run:
        serving.upsert_results(
            run, read_with_table_schema(spark, args.store, "aggregate_store")
        )


@_register_command("room-rollup", "registry", *_STREAMING_OPTIONS)
def _room_rollup(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly statistics per room from the changelog."""
    with _run_stream(spark, args, "aggregate_log") as run:
        serving.roll_up_rooms(
            run, read_with_table_schema(spark, args.registry, "sensor_registry")
        )


@_register_command("status", *_STREAMING_OPTIONS)
def _status(spark: SparkSession, args: Namespace) -> None:
    """Maintain a status table with the latest reading per sensor."""
    with _run_stream(spark, args) as run:
        serving.track_sensors(run)


@_register_command("heat-alerts", "raise-above", "clear-below", *_STREAMING_OPTIONS)
def _heat_alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise and clear overheating alerts."""
    with _run_stream(spark, args) as run:
        alerts.alert_on_heat(run, args.raise_above, args.clear_below)


@_register_command("learn-normal")
def _fit_baselines(spark: SparkSession, args: Namespace) -> None:
    """Fit per-sensor baselines from logger readings and write them to the models table."""
    write_table(
        fit_sensor_baselines(
            read_with_table_schema(spark, args.input, "sensor_readings")
        ),
        f"{args.output}/models",
    )


@_register_command("score", "models", *_WINDOW_OPTIONS, *_STREAMING_OPTIONS)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score live events against the fitted sensor baselines."""
    with _run_stream(spark, args) as run:
        alerts.score_live_events(run, spark.read.parquet(args.models), _policy(args))


@_register_command("sliding", *_STREAMING_OPTIONS)
def _sliding(spark: SparkSession, args: Namespace) -> None:
    """Maintain a one-hour sliding window summary of logger uploads."""
    with _run_stream(spark, args, "sensor_readings") as run:
        uploads.summarise_sliding(run)


@_register_command("sessions", *_STREAMING_OPTIONS)
def _sessions(spark: SparkSession, args: Namespace) -> None:
    """Track each logger's activity sessions from its uploads."""
    with _run_stream(spark, args, "sensor_readings") as run:
        uploads.track_sessions(run)


@_register_command("query", "name")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of tables. Write the result to <name> and any model to models/<name>."""
    query = named_queries()[args.name]
    query_kwargs = (
        {"output": f"{args.output}/models/{args.name}"}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    write_table(query(spark, args.input, **query_kwargs), f"{args.output}/{args.name}")
