"""Replay a folder's rows to a streaming job in their original arrival order, regardless of file layout."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    isnull,
    lit,
    percentile_approx,
    spark_partition_id,
)

from dewline.operators.limits import head, skip
from dewline.sources.files import (
    NewFiles,
    read_files,
    read_listed_files,
    read_new_files,
    stream_files,
    get_partitions_for_bytes,
)
from dewline.sources.storage import Folder, OwnedFolder, write_table

# Minimum size that justifies the overhead of a separate file and task.
_MIN_FILE_BYTES = 128 << 10


class _Segment(NamedTuple):
    intake: int
    number: int


class _IntakeRemainder(NamedTuple):
    """The rows an intake did not copy from its files: those whose first sort column is greater than ``after``."""

    after: str
    size: int


class Replay:
    """Expose a growing Parquet folder as the streaming DataFrame ``rows``, releasing one segment at a time.

    Each set of new files forms an *intake*. A single range shuffle copies it into segments that cover consecutive
    ranges of ``sort_columns``, with one file per task. A segment is released as a micro-batch by a folder rename, which
    must be atomic. All progress is persisted in ``work_dir``, so a later run resumes with the remaining segments and files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sort_columns: Sequence[str],
        work_dir: str,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._order = sort_columns
        self._work = work_dir
        self._released = Folder(spark, f"{work_dir}/released")
        self._released.create()
        self.rows = stream_files(spark, self._released.path, schema)

        self._intakes = len(Folder(spark, f"{work_dir}/intakes").finished_tables())
        self._taken = {
            uri
            for intake in range(self._intakes)
            for uri in self._manifest(intake).read_text().split()
        }
        self._waiting = [
            segment
            for intake in range(self._intakes)
            for segment in self._segments_of(intake)
        ]
        self._rest = self._stored_rest()
        self._rest_sizes: dict[int, int] | None = None
        self._first_own_intake = self._intakes
        self._own_release: OwnedFolder | None = None
        self._last_release: str | None = None
        self._sizes: dict[_Segment, Counter[int]] = {}
        self._partitions: set[int] = set()

    def has_waiting(self) -> bool:
        return bool(self._waiting)

    def take_in(
        self,
        segment_bytes: int,
        min_segments: int = 1,
        most_bytes: float = math.inf,
        segment_rows: int | None = None,
    ) -> bool:
        """Copy any new rows into segments. If interrupted, the rows are picked up again on retry.

        Each segment is limited to roughly ``segment_bytes`` and, if given, roughly ``segment_rows``.
        A call copies up to roughly ``most_bytes``, and the next call resumes from there. Return True if the
        source folder was scanned for new files and nothing remains to be copied.
        """
        is_resuming = self._rest is not None
        new_files = (
            self._left_over()
            if is_resuming
            else read_new_files(self._spark, self._path, self._schema, self._taken)
        )
        if not new_files:
            return True
        (df, uris, size_bytes), remainder = self._split(new_files, most_bytes)
        num_segments = max(min_segments, math.ceil(size_bytes / segment_bytes))
        if segment_rows:
            num_segments = max(num_segments, math.ceil(df.count() / segment_rows))
        avg_segment_bytes = size_bytes // num_segments
        files_per_segment = max(
            1,
            min(
                get_partitions_for_bytes(self._spark, avg_segment_bytes),
                avg_segment_bytes // _MIN_FILE_BYTES,
            ),
        )
        segment_number = floor(spark_partition_id() / files_per_segment)
        segmented_df = df.repartitionByRange(
            num_segments * files_per_segment, *self._order
        ).withColumn("segment", segment_number)

        self._manifest(self._intakes).write_text("\n".join(uris))
        self._rest_file(self._intakes).write_text(json.dumps(remainder))
        write_table(segmented_df, self._intake(self._intakes).path, ["segment"])
        self._taken.update(uris)
        self._waiting += self._segments_of(self._intakes)
        self._intakes += 1
        self._rest, self._rest_sizes = remainder, None
        return not is_resuming and remainder is None

    def release(self) -> None:
        """Release the next pending segment to the stream, or its remaining rows if partially released."""
        segment = self._waiting[0]
        if self._rows_released(segment):
            self.release_up_to(self._read(segment).count())
            return
        target = Folder(
            self._spark, f"{self._released.path}/{segment.intake}-{segment.number}"
        )
        if segment.intake >= self._first_own_intake:
            self._own_release = OwnedFolder(self._spark, target.path)
        target.create()
        # Refresh modification times: Spark skips files more than a week older than the newest it has seen.
        Folder(
            self._spark, f"{self._intake(segment.intake).path}/segment={segment.number}"
        ).touch("part-*")
        self._intake(segment.intake).move(
            f"segment={segment.number}", f"{target.path}/rows"
        )
        self._last_release = target.path
        del self._waiting[0]

    def release_up_to(self, limit: int) -> int:
        """Like ``release``, but release at most the next ``limit`` rows. Return the number of rows released."""
        segment = self._waiting[0]
        df = self._read(segment)
        start_offset = self._rows_released(segment)
        num_rows = df.count()
        if not start_offset and num_rows <= limit:
            self.release()
            return num_rows
        end_offset = min(num_rows, start_offset + limit)
        if end_offset > start_offset:
            write_table(
                skip(head(df, self._order, end_offset), self._order, start_offset),
                f"{self._work}/part",
            )
            # The folder name records how many of the segment's rows have been released so far.
            self._last_release = (
                f"{self._released.path}/{segment.intake}-{segment.number}-{end_offset}"
            )
            Folder(self._spark, self._work).move("part", self._last_release)
        if end_offset == num_rows:
            intake_folder = self._intake(segment.intake)
            intake_folder.move(
                f"segment={segment.number}",
                f"{intake_folder.path}/_released_in_parts_{segment.number}",
            )
            del self._waiting[0]
        return end_offset - start_offset

    def free(self) -> None:
        """Delete the last released copy, if this run created it. Call only after every reader has committed it."""
        if self._own_release:
            self._own_release.remove()
        self._own_release = None

    def backlog(self) -> dict[int, int]:
        """Return the pending record count per topic partition. Counts are cached, so each intake is scanned once."""
        for intake in {
            segment.intake for segment in self._waiting if segment not in self._sizes
        }:
            df = self._spark.read.schema("msg_partition int, segment int").parquet(
                self._intake(intake).path
            )
            for segment_number, partition, count in (
                df.groupBy("segment", "msg_partition").count().collect()
            ):
                self._sizes.setdefault(_Segment(intake, segment_number), Counter())[
                    partition
                ] = count
                self._partitions.add(partition)
        if not self._partitions and self._last_release:
            self._partitions.update(self._count(self._last_release))
        pending_counts = Counter(dict.fromkeys(self._partitions, 0))
        for segment in self._waiting:
            pending_counts.update(self._sizes[segment])
        for part in self._parts(self._waiting[0]) if self._waiting else ():
            pending_counts.subtract(self._count(f"{self._released.path}/{part}"))
        if self._rest and self._rest_sizes is None:
            self._rest_sizes = dict(
                self._left_over().rows.groupBy("msg_partition").count().collect()
            )
            self._partitions.update(self._rest_sizes)
        pending_counts.update(self._rest_sizes)
        return dict(pending_counts)

    def _split(
        self, new_files: NewFiles, most_bytes: float
    ) -> tuple[NewFiles, _IntakeRemainder | None]:
        """Split at roughly ``most_bytes``, using a single-column cutoff so predicate pushdown skips later row groups."""
        if new_files.size <= most_bytes:
            return new_files, None
        (cutoff,) = new_files.rows.agg(
            percentile_approx(self._order[0], most_bytes / new_files.size).cast(
                "string"
            )
        ).first()
        if cutoff is None:
            return new_files, None
        intake_df = new_files.rows.filter(
            isnull(self._order[0]) | ~self._comes_after(cutoff)
        )
        return NewFiles(intake_df, new_files.uris, int(most_bytes)), _IntakeRemainder(
            cutoff, new_files.size - int(most_bytes)
        )

    def _left_over(self) -> NewFiles:
        uris = self._manifest(self._intakes - 1).read_text().split()
        df = read_listed_files(self._spark, self._path, self._schema, uris)
        return NewFiles(
            df.filter(self._comes_after(self._rest.after)), uris, self._rest.size
        )

    def _comes_after(self, cutoff: str) -> Column:
        return col(self._order[0]) > lit(cutoff).cast(
            self.rows.schema[self._order[0]].dataType
        )

    def _stored_rest(self) -> _IntakeRemainder | None:
        remainder_file = self._rest_file(self._intakes - 1)
        fields = (
            json.loads(remainder_file.read_text()) if remainder_file.exists() else None
        )
        return fields and _IntakeRemainder(*fields)

    def _count(self, path: str) -> dict[int, int]:
        return dict(
            read_files(self._spark, path, self._schema)
            .groupBy("msg_partition")
            .count()
            .collect()
        )

    def _intake(self, intake: int) -> Folder:
        return Folder(self._spark, f"{self._work}/intakes/{intake}")

    def _manifest(self, intake: int) -> Folder:
        return Folder(self._spark, f"{self._work}/files/{intake}.txt")

    def _rest_file(self, intake: int) -> Folder:
        return Folder(self._spark, f"{self._work}/files/{intake}.rest.json")

    def _segments_of(self, intake: int) -> list[_Segment]:
        names = self._intake(intake).names("segment=*")
        return sorted(
            _Segment(intake, int(name.removeprefix("segment="))) for name in names
        )

    def _read(self, segment: _Segment) -> DataFrame:
        return read_files(
            self._spark,
            f"{self._intake(segment.intake).path}/segment={segment.number}",
            self._schema,
        )

    def _parts(self, segment: _Segment) -> list[str]:
        return self._released.names(f"{segment.intake}-{segment.number}-*")

    def _rows_released(self, segment: _Segment) -> int:
        return max(
            (int(part.rpartition("-")[2]) for part in self._parts(segment)), default=0
        )
