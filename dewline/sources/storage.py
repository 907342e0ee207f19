"""Helpers for any Spark-supported file system, and shared scratch space for intermediate tables."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from dewline.session import settings


class Folder:
    """A wrapper around a path and the Hadoop file system it resolves to."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def is_mounted(self) -> bool:
        """Return whether the path uses the ``file:`` scheme, e.g. a local disk or a mounted network share."""
        return self._files.getUri().getScheme() == "file"

    def contains(self, path: str) -> bool:
        """Return whether ``path`` is this folder or one of its descendants."""
        hadoop_path = self._to_path(path)
        qualified_path = hadoop_path.getFileSystem(self._files.getConf()).makeQualified(
            hadoop_path
        )
        return f"{qualified_path}/".startswith(
            f"{self._files.makeQualified(self._path)}/"
        )

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def size(self) -> int:
        """Return the total size in bytes, including subfolders. The path may be a glob pattern."""
        entries = self._files.globStatus(self._path) or []
        return sum(
            self._files.getContentSummary(entry.getPath()).getLength()
            for entry in entries
        )

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last matching name, if any, without fetching the others from the JVM."""
        entries = self._matches(pattern)
        return entries[-1].getPath().getName() if len(entries) else None

    def finished_tables(self) -> list[str]:
        """List the names of the subfolders with a ``_SUCCESS`` marker from a completed Spark write."""
        return [
            marker.getPath().getParent().getName()
            for marker in self._matches("*/_SUCCESS")
        ]

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._path)) as file:
            return file.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        with closing(self._files.create(self._path, True)) as file:
            file.write(text.encode())

    def touch(self, pattern: str) -> None:
        """Set the modification time of the entries that match a glob pattern to the current time."""
        for entry in self._matches(pattern):
            self._files.setTimes(entry.getPath(), int(time.time() * 1000), -1)

    def move(self, name: str, target: str) -> None:
        """Rename an entry of this folder to the path ``target``."""
        if not self._files.rename(
            self._to_path(self._path, name), self._to_path(target)
        ):
            raise OSError(f"could not move {self.path}/{name} to {target}")

    def set_aside(self) -> None:
        """Move any existing data to a sibling ``_replaced`` backup folder, which readers of the parent folder skip."""
        if self.exists():
            backup_id = (
                f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex}"
            )
            backup_dir = self._to_path(self._path.getParent(), f"_replaced/{backup_id}")
            self._files.mkdirs(backup_dir)
            if not self._files.rename(
                self._path, self._to_path(backup_dir, self._path.getName())
            ):
                raise OSError(f"could not move {self.path} to {backup_dir}")

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._files.globStatus(self._to_path(self._path, pattern)) or []


class OwnedFolder(Folder):
    """A folder created by this instance. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.create()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dewline-"))
    return sc.getCheckpointDir()


def _create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    return OwnedFolder(
        spark, f"{_checkpoint_root(spark)}/dewline-{label}-{uuid.uuid4().hex}"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = _create_scratch_folder(spark, label)
    folder.remove_at_exit()
    return folder.path


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> OwnedFolder:
    """Replace ``path`` with a Parquet table. Existing data may belong to others, so it is backed up, not deleted."""
    Folder(rows.sparkSession, path).set_aside()
    folder = OwnedFolder(rows.sparkSession, path)
    writer = rows.write.mode("append")
    writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).partitionBy(*partition_by).parquet(path)
    return folder


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a table and return a DataFrame that reads it back."""
    write_table(rows, path, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space so that it is computed once and survives executor loss."""
    return store(rows, f"{scratch_path(rows.sparkSession, 'stage')}/rows")


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the data when the ``with`` block exits."""
    folder = _create_scratch_folder(rows.sparkSession, "stage")
    try:
        yield store(rows, f"{folder.path}/rows")
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for the duration of a ``with`` block. Lost blocks are recomputed from their lineage."""
    # Compressing rows that are read just two or three times costs more than it saves.
    with settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        try:
            yield rows.persist()
        finally:
            rows.unpersist()
