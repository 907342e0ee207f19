"""Start, rate-limit and stop the queries of a streaming job."""

from __future__ import annotations

import math
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from dewline.operators.changelog import pane_encoding
from dewline.schemas import ARRIVAL_ORDER
from dewline.session import settings, get_shuffle_partitions, get_rows_per_task
from dewline.sources.files import (
    UploadFolder,
    get_max_batch_bytes,
    get_partitions_for_bytes,
)
from dewline.sources.replay import Replay
from dewline.sources.storage import Folder
from dewline.sources.topics import Batch, FolderTopic, KafkaTopic, Topic
from dewline.streaming.state import fail_on_data_loss

Source = Topic | UploadFolder
BatchHandler = Callable[[DataFrame, int], None]
ProgressHandler = Callable[[StreamingQueryProgress], None]

# Applied unless the session overrides them. RocksDB keeps state off-heap and can spill to disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted disk, Hadoop's default checkpoint commit spawns several processes per file.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_POLL_INTERVAL_S = 0.02
# Bytes a task parses in about 0.1 seconds, so that a batch takes about a tenth of the time limit.
_TASK_BYTES_PER_LIMIT_S = 128 << 10
# A run with a limit sorts only this many batches at a time, since it may stop before reading the rest.
_BATCHES_AHEAD = 4


@dataclass(frozen=True)
class Schedule:
    """Trigger mode (available input only, or continuous) and limits for a streaming job.

    A run stops at the first limit it reaches; zero or less means unlimited. ``max_seconds`` starts before the first
    read, and only the in-flight batch completes after it elapses. ``max_records`` includes invalid records.

    New files in a folder are split into at least ``min_batches`` micro-batches. Set ``input_is_final`` if the input
    will not grow, so that the number of state stores, which cannot change later, can be derived from its size.
    """

    continuous: bool = False
    interval_s: float = 10
    max_seconds: float = 0
    max_records: int = 0
    min_batches: int = 1
    input_is_final: bool = False


DRAIN = Schedule()


class StreamRun:
    """A single run of a streaming job, with its source, output folder and sinks.

    Checkpoints are stored in the output folder, so a later run with the same folder resumes where this one
    stopped. The folder must be on storage shared by all executors. After the run, ``stopped_by`` is ``end_of_input``,
    ``time_limit`` or ``record_limit``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        schedule: Schedule = DRAIN,
    ):
        self.spark = spark
        self.source = source
        self._output = output
        self._schedule = schedule
        self.stopped_by: str | None = None
        # When the current batch was released to the stream, in epoch seconds. Only set during a replay.
        self.released_at = math.inf
        self._replay: Replay | None = None
        self._batch_rows: int | None = None
        self._sinks: list[_Sink] = []

    def rows_in_order(
        self,
        job_name: str,
        sort_columns: Sequence[str] = ARRIVAL_ORDER,
        holds_rows: bool = False,
    ) -> DataFrame:
        """Stream the input as micro-batches ordered by ``sort_columns``, like a broker's per-partition ordering.

        ``job_name`` is the name of the job's first sink, under which its read position is stored. Set ``holds_rows`` if
        the job buffers rows in memory for a whole batch. Batches from a folder are then also capped at
        ``get_rows_per_task`` rows per task, since compressed size is a poor estimate of memory use.
        """
        if isinstance(self.source, KafkaTopic):
            return self.source.stream(self.spark, self._schedule.max_records)
        self._replay = Replay(
            self.spark,
            self.source.path,
            self.source.schema,
            sort_columns,
            self.path(f"replays/{job_name}"),
        )
        self._batch_rows = (
            get_rows_per_task(self.spark) * get_shuffle_partitions(self.spark)
            if holds_rows
            else None
        )
        return self._replay.rows

    def rows_in_any_order(
        self, job_name: str, limit_sort_columns: Sequence[str] = ARRIVAL_ORDER
    ) -> DataFrame:
        """Stream the input without sorting it, unless a record limit in this or an earlier run requires ordering."""
        if (
            not isinstance(self.source, KafkaTopic)
            and not Folder(self.spark, self.path(f"replays/{job_name}")).exists()
        ):
            if self._schedule.max_records <= 0:
                return self.source.stream(self.spark, self._batch_bytes())
            if Folder(self.spark, self.path(f"checkpoints/{job_name}")).exists():
                raise ValueError(
                    "a job that began without a record limit cannot go on with one; choose a new output"
                )
        return self.rows_in_order(job_name, limit_sort_columns)

    def path(self, name: str) -> str:
        return f"{self._output}/{name}"

    def changelog(self, topic: Topic | None) -> Topic:
        """Prepare and return the changelog topic, defaulting to a folder topic in the output folder."""
        topic = topic or FolderTopic(self.path("changelog"))
        topic.prepare(self.spark)
        return topic

    def publish_panes(
        self,
        changelog: Topic,
        panes: DataFrame,
        batch_id: int,
        order_by: Sequence[str] = (),
    ) -> None:
        """Publish a micro-batch's results exactly once, even if the batch is retried."""
        if not changelog.publish(
            panes, pane_encoding(), Batch(f"stream-{self._job_id}-{batch_id}"), order_by
        ):
            # Force evaluation, since state is only saved when the batch is computed.
            panes.write.format("noop").mode("append").save()

    def append_to_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Callable[[], DataFrame]:
        """Append rows exactly once to the Parquet table ``name``. Returns a function that reads the table."""
        writer = (
            df.writeStream.format("parquet")
            .option("path", self.path(name))
            .partitionBy(*partition_by)
        )
        self._sinks.append(_Sink(name, writer, emits_when_idle=True))
        return lambda: self.spark.read.schema(df.schema).parquet(self.path(name))

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: BatchHandler,
        on_progress: ProgressHandler | None = None,
        aggregates_counted_events: bool = False,
    ) -> None:
        """Pass each batch of new or updated rows to ``handler``, which must be idempotent.

        A batch in which the watermark dropped late rows fails before it is committed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark disables adaptive execution for stateful streams, but a handler's joins need its skew handling.
            with settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                handler(batch_df, batch_id)
            fail_on_data_loss(self.spark, sink.rows_behind_watermark())

        writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
        sink = _Sink(name, writer, False, on_progress, aggregates_counted_events)
        self._sinks.append(sink)

    def backlog(self, progress: StreamingQueryProgress) -> dict[int, int]:
        """Return the number of unread records per partition after a batch, for a topic that is read in order."""
        return (
            self._replay.backlog()
            if self._replay
            else self.source.backlog(progress.sources[0])
        )

    def execute(self) -> None:
        """Run all sinks concurrently until the input is exhausted or a limit is reached. If one fails, stop them all."""
        max_seconds = self._schedule.max_seconds
        deadline = time.monotonic() + (max_seconds if max_seconds > 0 else math.inf)
        try:
            for sink in self._sinks:
                self._start(sink)
            self.stopped_by = (
                self._feed_replay(deadline) if self._replay else self._follow(deadline)
            )
        finally:
            for sink in self._sinks:
                if sink.started.is_set():
                    sink.query.stop()
        self._report()

    @cached_property
    def _job_id(self) -> str:
        """A persistent ID shared by all runs that use this output folder."""
        id_file = Folder(self.spark, self.path(f"checkpoints/{self._sinks[0].name}.id"))
        if not id_file.exists():
            id_file.write_text(uuid.uuid4().hex)
        return id_file.read_text()

    def _batch_bytes(self) -> int:
        max_bytes = get_max_batch_bytes(self.spark)
        max_seconds = self._schedule.max_seconds
        return (
            min(
                max_bytes,
                math.ceil(max_seconds)
                * _TASK_BYTES_PER_LIMIT_S
                * get_shuffle_partitions(self.spark),
            )
            if max_seconds > 0
            else max_bytes
        )

    def _start(self, sink: _Sink) -> None:
        if self._replay:
            trigger = {
                "processingTime": (
                    "1 second" if self._schedule.continuous else "0 seconds"
                )
            }
        elif self._schedule.max_records > 0:
            # The first Kafka batch covers the whole record limit, and the run stops long before the next trigger.
            trigger = {"processingTime": "100000 days"}
        elif self._schedule.continuous:
            trigger = {"processingTime": f"{self._schedule.interval_s} seconds"}
        else:
            trigger = {"availableNow": True}
        # A query copies the session's settings when it starts.
        with settings(self.spark, self._query_settings(sink)):
            sink.query = sink.writer.trigger(**trigger).start(
                checkpointLocation=self.path(f"checkpoints/{sink.name}")
            )
        sink.started.set()

    def _query_settings(self, sink: _Sink) -> dict[str, str]:
        defaults = _STATE_DEFAULTS | (
            _MOUNTED_DISK_DEFAULTS
            if Folder(self.spark, self._output).is_mounted()
            else {}
        )
        query_conf = {
            name: self.spark.conf.get(name, None) or value
            for name, value in defaults.items()
        }
        num_partitions = get_shuffle_partitions(self.spark)
        if self._schedule.input_is_final:
            num_partitions = get_partitions_for_bytes(
                self.spark, Folder(self.spark, self.source.path).size()
            )
        query_conf["spark.sql.shuffle.partitions"] = str(num_partitions)
        query_conf["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
            sink.emits_when_idle
        )
        if sink.aggregates_counted_events:
            # Spark rejects a stateful operator after an update-mode aggregation. It is safe here because
            # state.deduplicate_event_stream never emits a row twice.
            query_conf[
                "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"
            ] = "false"
        return query_conf

    def _feed_replay(self, deadline: float) -> str:
        """Release replay segments one at a time, each after all sinks have committed the previous one."""
        replay = self._replay
        schedule = self._schedule
        caught_up = False
        remaining_records = schedule.max_records if schedule.max_records > 0 else None
        read_ahead_bytes = (
            _BATCHES_AHEAD * self._batch_bytes()
            if remaining_records or schedule.max_seconds > 0
            else math.inf
        )
        while True:
            for sink in self._sinks:
                sink.query.processAllAvailable()
            self._report()
            replay.free()
            if remaining_records == 0:
                return "record_limit"
            if caught_up and not replay.has_waiting():
                if not schedule.continuous:
                    return "end_of_input"
                time.sleep(
                    max(0, min(schedule.interval_s, deadline - time.monotonic()))
                )
            if not replay.has_waiting() and time.monotonic() < deadline:
                with _cancel_jobs_at(self.spark, deadline):
                    caught_up = replay.take_in(
                        self._batch_bytes(),
                        schedule.min_batches,
                        read_ahead_bytes,
                        self._batch_rows,
                    )
            if time.monotonic() >= deadline:
                return "time_limit"
            if replay.has_waiting():
                if remaining_records is None:
                    replay.release()
                else:
                    remaining_records -= replay.release_up_to(remaining_records)
                self.released_at = time.time()

    def _follow(self, deadline: float) -> str:
        while time.monotonic() < deadline and self._schedule.max_records <= 0:
            timeout_s = min(max(deadline - time.monotonic(), _POLL_INTERVAL_S), 1.0)
            if all([sink.query.awaitTermination(timeout_s) for sink in self._sinks]):
                return "end_of_input"
            self._report()
        for sink in self._sinks:
            sink.finish_batch()
        return "record_limit" if self._schedule.max_records > 0 else "time_limit"

    def _report(self) -> None:
        for sink in self._sinks:
            sink.report()


@contextmanager
def _cancel_jobs_at(spark: SparkSession, deadline: float) -> Iterator[None]:
    """Cancel the block's Spark jobs once the deadline passes, and suppress the resulting error."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    finished = threading.Event()

    def cancel_after_deadline() -> None:
        while not finished.wait(
            min(
                max(deadline - time.monotonic(), _POLL_INTERVAL_S),
                threading.TIMEOUT_MAX,
            )
        ):
            sc.cancelJobsWithTag(job_tag)

    threading.Thread(target=cancel_after_deadline, daemon=True).start()
    sc.addJobTag(job_tag)
    try:
        yield
    except (Py4JJavaError, PySparkException):
        if time.monotonic() < deadline:
            raise
    finally:
        finished.set()
        sc.removeJobTag(job_tag)


@dataclass
class _Sink:
    name: str
    writer: DataStreamWriter
    # Whether advancing the watermark alone can produce output, making no-data micro-batches worth running.
    emits_when_idle: bool
    on_progress: ProgressHandler | None = None
    aggregates_counted_events: bool = False
    query: StreamingQuery | None = None
    started: threading.Event = field(default_factory=threading.Event)
    reported: int = -1

    def report(self) -> None:
        """Call ``on_progress`` for each batch completed since the last call."""
        for progress in self.query.recentProgress if self.on_progress else ():
            if progress.batchId > self.reported and "addBatch" in progress.durationMs:
                self.reported = progress.batchId
                self.on_progress(progress)

    def rows_behind_watermark(self) -> int:
        """Count the rows dropped by the watermark in the current batch.

        Reads the physical plan's metrics, since the progress report is only available after the commit.
        """
        self.started.wait()
        plan_nodes = [self.query._jsq.streamingQuery().lastExecution().executedPlan()]
        num_dropped = 0
        while plan_nodes:
            metric, children = (
                plan_nodes[-1].metrics().get("numRowsDroppedByWatermark"),
                plan_nodes.pop().children(),
            )
            num_dropped += metric.get().value() if metric.isDefined() else 0
            plan_nodes += [children.apply(i) for i in range(children.size())]
        return num_dropped

    def finish_batch(self) -> None:
        """Wait for the in-flight batch, if any, to commit."""

        def get_last_trigger_time() -> str | None:
            progress = self.query.lastProgress
            return progress and progress.timestamp

        initial_trigger_time = get_last_trigger_time()
        while get_last_trigger_time() == initial_trigger_time and (
            initial_trigger_time is None or self.query.status["isTriggerActive"]
        ):
            if self.query.awaitTermination(_POLL_INTERVAL_S):
                return
