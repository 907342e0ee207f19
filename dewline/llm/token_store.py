"""Token ids stored in raw binary shards, with constant-time document lookup through a minimal perfect hash.

Directory layout::

    tokens/000000.bin   raw little-endian token ids, sorted by document id within and across shards
    index/000000.mph    the level count, level sizes, hash words, and one slot per document
    store.json          the token id width and the number of index partitions; written last

Each slot holds a key fingerprint, used to reject unknown keys, and the location of the document's tokens. Keys are
hashed into index partitions of bounded size, so each partition is built by one task and a lookup opens only one.
Executors read and write the files directly, on any filesystem accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc

from dewline.llm.arrays import (
    RaggedArray,
    run_start_mask,
    mix64,
    sizes_to_offsets,
    slice_by_size,
)
from dewline.llm.corpus import (
    low_disk_staging,
    select_id_and_text,
    estimate_size_bytes,
    iter_text_chunks,
)
from dewline.llm.perfect_hash import WORD_DTYPE, build_perfect_hash, find_slots
from dewline.llm.tokens import ENCODE_BYTES, Vocabulary
from dewline.session import configure, get_shuffle_partitions
from dewline.sources.storage import OwnedFolder, staged

_LOCATION_FIELDS = ["start", "shard", "offset", "n_tokens"]
_SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("start", "<i8"),
        ("shard", "<u4"),
        ("offset", "<i8"),
        ("n_tokens", "<u4"),
    ]
)
_COUNT_DTYPE = np.dtype("<i8")
_MIN_SHARD_BYTES = 1 << 20
_IDS_PER_READ = 2 << 20
# Coalesce reads across gaps up to this size, since skipping them is not worth another request.
_READ_GAP_BYTES = 16 << 10


@dataclass(frozen=True)
class TokenStore:
    """A fully written store. Create one with ``write_token_store``, or ``open`` one by URI or absolute path."""

    path: str
    id_type: str
    index_parts: int
    n_documents: int
    n_tokens: int

    @classmethod
    def open(cls, path: str) -> TokenStore:
        with _open_input_file(f"{path}/store.json") as file:
            return cls(**{**json.loads(file.read()), "path": path})

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not stored. Uses a few small reads and does not need Spark."""
        keys = np.array([doc_id], np.int64)
        locations = self.locate(int(self.parts_of(keys)[0]), keys)
        return self.read_ids(locations)[0] if len(locations) else None

    def parts_of(self, doc_ids: np.ndarray) -> np.ndarray:
        return (_fingerprints(doc_ids) % np.uint64(self.index_parts)).astype(np.int64)

    def locate(self, partition: int, doc_ids: np.ndarray) -> pa.RecordBatch:
        """Return the locations of ``doc_ids``, omitting unknown ids. All ids must belong to the given index partition."""
        keys = _fingerprints(doc_ids)
        with _open_input_file(_index_path(self.path, partition)) as file:
            (n_levels,) = _read_records(file, 0, _COUNT_DTYPE, np.arange(1))
            levels = _read_records(
                file, _COUNT_DTYPE.itemsize, _COUNT_DTYPE, np.arange(n_levels)
            ).tolist()
            words_offset = _COUNT_DTYPE.itemsize * (n_levels + 1)
            slot_indices = find_slots(
                keys, levels, partial(_read_records, file, words_offset, WORD_DTYPE)
            )
            candidates = np.flatnonzero(slot_indices >= 0)
            slots = _read_records(
                file,
                words_offset + WORD_DTYPE.itemsize * sum(levels),
                _SLOT_DTYPE,
                slot_indices[candidates],
            )
        is_match = slots["fingerprint"] == keys[candidates]
        location_columns = {
            name: slots[name][is_match].astype(np.int64) for name in _LOCATION_FIELDS
        }
        return pa.record_batch(
            {"doc_id": doc_ids[candidates[is_match]], **location_columns}
        )

    def read_ids(self, locations: pa.RecordBatch) -> RaggedArray:
        """Read the token ids at ``locations``, which must be in a single shard and sorted by offset."""
        itemsize = np.dtype(self.id_type).itemsize
        sizes = locations["n_tokens"].to_numpy()
        with _open_input_file(
            _shard_path(self.path, locations["shard"][0].as_py())
        ) as file:
            payload = _read_ranges(
                file, locations["offset"].to_numpy() * itemsize, sizes * itemsize
            )
        return RaggedArray(
            np.frombuffer(payload, self.id_type).astype("<u4"), sizes_to_offsets(sizes)
        )


def write_token_store(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    shard_text_bytes: int = 256 << 20,
    keys_per_part: int = 1 << 16,
) -> TokenStore:
    """Tokenize the documents into a new store, appending ``end_id`` to each. ``path`` must not exist yet.

    Null or empty text is stored as just ``end_id``. Rows with a null id are dropped, and rows that share an id are
    deduplicated by keeping the lexicographically greatest text. Texts are never truncated, and other columns are
    ignored. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents).dropna(subset="doc_id")
    get_encoder = vocabulary.encoder(spark)
    size_bytes = estimate_size_bytes(texts)
    id_type = "<u2" if max(vocabulary.size() - 1, end_id) < 1 << 16 else "<u4"
    n_shards = max(
        1,
        math.ceil(size_bytes / shard_text_bytes),
        min(get_shuffle_partitions(spark), size_bytes // _MIN_SHARD_BYTES),
    )
    path = OwnedFolder(spark, path).uri()
    for name in ("tokens", "index"):
        OwnedFolder(spark, f"{path}/{name}")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with _open_atomic_output(_shard_path(path, shard)) as file:
            for chunk in iter_text_chunks(
                _deduplicate_by_doc_id(batches), ENCODE_BYTES
            ):
                ids = get_encoder().encode(chunk["text"], end_id)
                file.write(ids.values.astype(id_type))
                location_columns = {
                    "shard": np.full(len(ids), shard),
                    "offset": tokens_written + ids.offsets[:-1],
                }
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        **location_columns,
                        "n_tokens": ids.sizes(),
                    }
                )
                tokens_written += len(ids.values)

    sorted_texts = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", desc("text")
    )
    write_results = sorted_texts.mapInArrow(
        write_shard, "doc_id bigint, shard bigint, offset bigint, n_tokens bigint"
    )
    with low_disk_staging(spark), staged(write_results) as locations:
        totals = locations.groupBy("shard").agg(count("*"), F.sum("n_tokens")).collect()
        shard_ids, doc_counts, token_counts = (
            np.array(sorted(totals), np.int64).reshape(-1, 3).T
        )
        n_documents = int(doc_counts.sum())
        n_tokens = int(token_counts.sum())
        store = TokenStore(
            path,
            id_type,
            max(1, math.ceil(n_documents / keys_per_part)),
            n_documents,
            n_tokens,
        )
        _write_index(store, locations, shard_ids, sizes_to_offsets(token_counts))
    with _open_atomic_output(f"{path}/store.json") as file:
        file.write(json.dumps(asdict(store)).encode())
    return store


def look_up_tokens(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Return one row per distinct ``doc_id`` in ``keys`` that exists in the store.

    ``start`` is the document's global token offset, and ``ids`` holds its ``n_tokens`` token ids as little-endian
    unsigned 32-bit integers.
    """

    def locate_documents(rows: pa.Table) -> pa.Table:
        return pa.table(
            store.locate(rows["part"][0].as_py(), rows["doc_id"].to_numpy())
        )

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(batch["shard"].to_numpy())), len(batch)]
            ):
                for row_slice in slice_by_size(
                    batch["n_tokens"][start:end].to_numpy(), _IDS_PER_READ
                ):
                    locations = batch[start:end][row_slice]
                    ids = store.read_ids(locations).to_binary()
                    yield locations.select(
                        ["doc_id", "start", "n_tokens"]
                    ).append_column("ids", ids)

    spark = configure(keys.sparkSession)
    lookup_keys = _with_index_partition(
        store,
        keys.select(col("doc_id").cast("bigint").alias("doc_id")).dropna().distinct(),
    )
    location_schema = ", ".join(
        f"{name} bigint" for name in ("doc_id", *_LOCATION_FIELDS)
    )
    locations = lookup_keys.groupBy("part").applyInArrow(
        locate_documents, location_schema
    )
    sorted_locations = locations.repartition(
        get_shuffle_partitions(spark), "shard"
    ).sortWithinPartitions("start")
    return sorted_locations.mapInArrow(
        read_tokens, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _with_index_partition(store: TokenStore, df: DataFrame) -> DataFrame:
    def get_partition_ids(doc_ids: pa.Array) -> pa.Array:
        return pa.array(store.parts_of(doc_ids.to_numpy()))

    return df.withColumn("part", arrow_udf(get_partition_ids, "bigint")("doc_id"))


def _write_index(
    store: TokenStore,
    locations: DataFrame,
    shard_ids: np.ndarray,
    shard_starts: np.ndarray,
) -> None:
    def write_partition(partition: pa.Table, rows: pa.Table) -> pa.Table:
        base_offsets = shard_starts[
            np.searchsorted(shard_ids, rows["shard"].to_numpy())
        ]
        rows = rows.append_column("start", [base_offsets + rows["offset"].to_numpy()])
        keys = _fingerprints(rows["doc_id"].to_numpy())
        levels, words = build_perfect_hash(keys)
        slots = np.empty(len(keys), _SLOT_DTYPE)
        entries = np.rec.fromarrays(
            [keys, *[rows[name].to_numpy() for name in _LOCATION_FIELDS]], _SLOT_DTYPE
        )
        slots[find_slots(keys, levels, words.take)] = entries
        with _open_atomic_output(
            _index_path(store.path, partition["part"][0].as_py())
        ) as file:
            for section in (
                np.array([len(levels), *levels], _COUNT_DTYPE),
                words,
                slots,
            ):
                file.write(section.tobytes())
        return partition

    partitions = (
        locations.sparkSession.range(store.index_parts).toDF("part").groupBy("part")
    )
    partitions.cogroup(
        _with_index_partition(store, locations).groupBy("part")
    ).applyInArrow(write_partition, "part bigint").count()


def _deduplicate_by_doc_id(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    last_doc_id = None
    for chunk in iter_text_chunks(batches, ENCODE_BYTES):
        doc_ids = chunk["doc_id"].to_numpy()
        is_first = run_start_mask(doc_ids)
        is_first[0], last_doc_id = doc_ids[0] != last_doc_id, doc_ids[-1]
        yield chunk.filter(is_first)


def _fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    """Hash document ids with a bijection, so lookups never return false positives."""
    return mix64(doc_ids.view(np.uint64))


def _shard_path(store: str, shard: int) -> str:
    return f"{store}/tokens/{shard:06d}.bin"


def _index_path(store: str, partition: int) -> str:
    return f"{store}/index/{partition:06d}.mph"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI for Arrow. Hadoop uses a different S3 scheme and does not percent-encode ``file:`` paths."""
    scheme, colon, rest = uri.partition(":")
    return FileSystem.from_uri(
        {"s3a": f"s3:{rest}", "file": "/" + rest.lstrip("/")}.get(scheme, uri)
        if colon
        else uri
    )


def _open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success. Task attempts write identical bytes, so the first is kept."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    with filesystem.open_output_stream(temp_path) as file:
        yield file
    if filesystem.get_file_info(path).is_file:
        filesystem.delete_file(temp_path)
    else:
        filesystem.move(temp_path, path)


def _read_ranges(file: pa.NativeFile, starts: np.ndarray, sizes: np.ndarray) -> bytes:
    """Read and concatenate ascending byte ranges, coalescing nearby ranges into one request."""
    ends, parts = starts + sizes, []
    split_indices = np.flatnonzero(starts[1:] - ends[:-1] > _READ_GAP_BYTES) + 1
    for group_starts, group_ends in (
        zip(np.split(starts, split_indices), np.split(ends, split_indices))
        if len(starts)
        else ()
    ):
        base = int(group_starts[0])
        buffer = memoryview(file.read_at(int(group_ends[-1]) - base, base))
        parts += [
            buffer[start - base : end - base]
            for start, end in zip(group_starts.tolist(), group_ends.tolist())
        ]
    return b"".join(parts)


def _read_records(
    file: pa.NativeFile, base: int, layout: np.dtype, numbers: np.ndarray
) -> np.ndarray:
    unique_indices, inverse = np.unique(numbers, return_inverse=True)
    data = _read_ranges(
        file,
        base + unique_indices * layout.itemsize,
        np.full(len(unique_indices), layout.itemsize),
    )
    return np.frombuffer(data, layout)[inverse]
