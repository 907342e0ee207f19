"""Find the small set of candidate suffixes at which a maximal repeat can start.

A full suffix array would be many times the size of the corpus. However, a maximal repeat can only start with a
minimum-length *window* that is shared by several documents and is *left-branching*: its occurrences are not all
preceded by the same byte. Two aggregation passes find these windows without shuffling text by key.

1. Each window's *anchor* is its minimizer: the substring of about half its length with the smallest hash. Identical
   windows have identical anchors, and about a dozen adjacent windows share one. An anchor unique to one document
   rules out all its windows, and an anchor that always has the same context shows that none of them branches.
2. The windows of the remaining anchors are counted individually.

The corpus is processed in blocks and each block emits a key once, which limits skew: a task receives at most one
record per block for any key. Key collisions only add candidates. Contexts are compared by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from dewline.functions.columns import total
from dewline.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    RaggedArray,
    as_ragged_bytes,
    run_start_mask,
    sliding_uint64,
    mix64,
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    runs,
)
from dewline.llm.corpus import low_disk_staging, select_id_and_text, iter_text_chunks
from dewline.llm.interval_tree import DIVERSE
from dewline.session import get_shuffle_partitions
from dewline.sources.storage import materialize, staged

SHARED, FORKS_LEFT, FORKS_RIGHT, CROWDED, DOUBTFUL = (
    np.uint8(1 << bit) for bit in range(5)
)

_ANCHOR_DTYPE = np.dtype(
    [
        ("key", "<u4"),
        ("left", "<u8"),
        ("right", "u1"),
        ("count", "<u2"),
        ("flags", "u1"),
    ]
)
_WINDOW_DTYPE = np.dtype(
    [("key", "<u4"), ("left", "u1"), ("right", "u1"), ("count", "<u2"), ("flags", "u1")]
)
_KEY_FLAGS_DTYPE = np.dtype([("key", "<u4"), ("flags", "u1")])
_MARKED_BLOCK_SCHEMA = (
    "block bigint, documents binary, windows binary, n_doubtful bigint"
)
_SUFFIX_SCHEMA = "left bigint, text binary, first_doc bigint, last_doc bigint, places array<bigint>, block bigint"

_RECORDS_PER_BUCKET = 1 << 19
_BUCKETS_PER_TASK = 4
_WINDOW_BATCH_SIZE = 1 << 15
# Sample one in this many anchors as a candidate split point for long repeats that never branch.
_ANCHORS_PER_REST = 1024


@dataclass(frozen=True)
class RepeatSearchConfig:
    """The ``min_length`` of a repeat in bytes, plus work limits that never affect which bytes count as repeated.

    A repeat is split into parts that overlap by ``min_length - 1`` bytes if more than ``crowd`` of its occurrences
    diverge within it. It may also be split after ``most_nested`` repeat starts or ``part_bytes`` bytes in the
    enclosing shared text. This keeps the total suffix size linear in the corpus size and each subtree small.
    """

    min_length: int = 50
    crowd: int = 1024
    most_nested: int = 8
    part_bytes: int = 16 << 10
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            not 2 <= self.min_length <= _WINDOW_BATCH_SIZE
            or not 0 < self.crowd < 0xFFFF
        ):
            raise ValueError(
                f"min_length must be from 2 to {_WINDOW_BATCH_SIZE}, and crowd from 1 to 65534"
            )

    @property
    def anchor_bytes(self) -> int:
        return self.min_length // 2 + 1

    @property
    def choices(self) -> int:
        """The number of possible anchor start positions within a window."""
        return self.min_length - self.anchor_bytes + 1


class Block(NamedTuple):
    """A batch of whole documents with concatenated text. Positions are byte offsets from the start of the block."""

    doc_ids: pa.Array
    text: RaggedArray

    @classmethod
    def unpack(cls, packed: pa.BinaryScalar) -> Block:
        batch = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
        return cls(batch["doc_id"], as_ragged_bytes(batch["text"]))


class _Anchors(NamedTuple):
    """Each anchor's position and document index, and the ``count`` windows starting at ``first`` that share it."""

    at: np.ndarray
    owner: np.ndarray
    first: np.ndarray
    count: np.ndarray


def find_candidate_suffixes(
    documents: DataFrame, config: RepeatSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the corpus blocks and the suffixes that can start a repeat, each truncated where its shared text ends.

    A suffix row holds the positions (``places``) in a ``block`` where ``text`` follows the byte ``left``, along with
    their minimum and maximum document IDs. This avoids storing a suffix again for each occurrence within a block.
    """
    spark = documents.sparkSession
    with low_disk_staging(spark):
        with staged(_pack_blocks(documents, config.block_bytes)) as blocks:
            total_bytes = blocks.agg(total("n_bytes")).first()[0]
            anchor_agg = _KeyAggregator(
                _ANCHOR_DTYPE,
                2 * total_bytes // config.choices,
                config,
                get_shuffle_partitions(spark),
            )
            with staged(anchor_agg.take(blocks, _emit_anchor_records)) as key_flags:
                marked = materialize(
                    anchor_agg.answer(
                        blocks, key_flags, _mark_windows, _MARKED_BLOCK_SCHEMA
                    )
                )
        window_agg = _KeyAggregator(
            _WINDOW_DTYPE,
            marked.agg(total("n_doubtful")).first()[0],
            config,
            get_shuffle_partitions(spark),
        )
        unresolved = marked.filter(col("n_doubtful") > 0)
        key_flags = window_agg.take(unresolved, _emit_window_records)
        suffixes = materialize(
            window_agg.answer(unresolved, key_flags, _extract_suffixes, _SUFFIX_SCHEMA)
        )
    return marked.select("block", "documents"), suffixes


def _pack_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, chunk.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as writer:
                writer.write_batch(chunk)
            yield pa.record_batch(
                {"documents": [sink.getvalue().to_pybytes()], "n_bytes": [chunk.nbytes]}
            )

    blocks = select_id_and_text(documents).mapInArrow(
        serialize_blocks, "documents binary, n_bytes bigint"
    )
    return blocks.withColumn("block", monotonically_increasing_id())


class _KeyAggregator:
    """Aggregates records by key across blocks, then joins the flags of shared keys back to each block.

    A key is a bucket ID plus 32 hash bits. The bucket count scales with the corpus, so collisions stay rare.
    """

    def __init__(
        self, dtype: np.dtype, records: int, config: RepeatSearchConfig, n_tasks: int
    ):
        self.search, self._layout = config, dtype
        self._buckets = max(
            _BUCKETS_PER_TASK * n_tasks, math.ceil(records / _RECORDS_PER_BUCKET)
        )

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self._buckets << 32)).view(np.int64)

    def records(
        self, keys: np.ndarray, doc_indices: np.ndarray, **fields: np.ndarray
    ) -> pa.RecordBatch:
        """Pre-aggregate a block's ``left``, ``right`` and ``flags`` by key into one row of records per bucket."""
        keys, fields, _ = _merge_equal_keys(
            keys, doc_indices, {**fields, "count": np.ones(len(keys), np.uint16)}
        )
        packed = np.rec.fromarrays(
            [keys, *[fields[name] for name in self._layout.names[1:]]], self._layout
        )
        bucket_starts = np.flatnonzero(run_start_mask(keys >> 32))
        records = RaggedArray(
            packed.view(np.uint8),
            np.append(bucket_starts, len(keys)) * self._layout.itemsize,
        )
        return pa.record_batch(
            {"bucket": keys[bucket_starts] >> 32, "records": records.to_binary()}
        )

    def take(
        self, blocks: DataFrame, emit_records: Callable[..., Iterator[pa.RecordBatch]]
    ) -> DataFrame:
        """Aggregate the output of ``emit_records`` by key and return the flags of each block's shared keys."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (
                batch[index : index + 1]
                for batch in batches
                for index in range(len(batch))
            ):
                for records in emit_records(self, row):
                    yield records.append_column(
                        "block", pa.repeat(row["block"][0], len(records))
                    )

        def reduce_bucket(rows: pa.Table) -> pa.Table:
            records = _unpack_records(rows["records"], self._layout)
            source_rows = records.owners()
            fields = {name: records.values[name] for name in self._layout.names[1:]}
            _, merged, group_ids = _merge_equal_keys(
                records.values["key"].astype(np.int64), source_rows, fields
            )
            flags = (merged["flags"] | CROWDED * (merged["count"] > self.search.crowd))[
                group_ids
            ]
            shared = np.flatnonzero(flags & SHARED)
            packed = np.rec.fromarrays(
                [records.values["key"][shared], flags[shared]], _KEY_FLAGS_DTYPE
            )
            key_flags = RaggedArray(
                packed.view(np.uint8),
                np.searchsorted(shared, records.offsets) * _KEY_FLAGS_DTYPE.itemsize,
            )
            flag_rows = rows.select(["block", "bucket"]).append_column(
                "verdicts", key_flags.to_binary()
            )
            return flag_rows.filter(key_flags.sizes() > 0)

        bucketed_records = blocks.mapInArrow(
            map_blocks, "bucket bigint, records binary, block bigint"
        )
        return bucketed_records.groupBy("bucket").applyInArrow(
            reduce_bucket, "block bigint, bucket bigint, verdicts binary"
        )

    def answer(
        self,
        blocks: DataFrame,
        key_flags: DataFrame,
        process_block: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``process_block`` with each block and a key-to-flags lookup function that returns 0 for unshared keys."""

        def process_cogroup(row: pa.Table, flag_rows: pa.Table) -> pa.Table:
            flag_records = _unpack_records(flag_rows["verdicts"], _KEY_FLAGS_DTYPE)
            keys = (
                flag_rows["bucket"].to_numpy()[flag_records.owners()] << 32
            ) | flag_records.values["key"]
            order = np.argsort(keys)
            keys, flags = np.append(keys[order], -1), np.append(
                flag_records.values["flags"][order], np.uint8(0)
            )

            def flags_of(lookup_keys: np.ndarray) -> np.ndarray:
                indices = np.searchsorted(keys[:-1], lookup_keys)
                return flags[indices] * (keys[indices] == lookup_keys)

            return process_block(self, row, flags_of)

        return (
            blocks.groupBy("block")
            .cogroup(key_flags.groupBy("block"))
            .applyInArrow(process_cogroup, schema)
        )


def _unpack_records(column: pa.ChunkedArray, dtype: np.dtype) -> RaggedArray:
    packed = as_ragged_bytes(column.combine_chunks())
    return RaggedArray(packed.values.view(dtype), packed.offsets // dtype.itemsize)


def _merge_equal_keys(
    keys: np.ndarray, source_ids: np.ndarray, fields: dict[str, np.ndarray]
) -> tuple[np.ndarray, dict[str, np.ndarray], np.ndarray]:
    """Return the sorted distinct keys, one merged record per key, and the group index of each input record."""
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    first_indices = order[is_first]
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.cumsum(is_first) - 1
    merged = {name: values[first_indices] for name, values in fields.items()}
    merged["count"] = np.minimum(
        np.bincount(group_ids, fields["count"]), 0xFFFF
    ).astype(np.uint16)

    duplicate_indices = order[~is_first]
    flags = fields["flags"][duplicate_indices]
    reference_indices = first_indices[group_ids[duplicate_indices]]
    for flag, values in (
        (SHARED, source_ids),
        (FORKS_LEFT, fields["left"]),
        (FORKS_RIGHT, fields["right"]),
    ):
        flags |= flag * (values[duplicate_indices] != values[reference_indices])
    np.bitwise_or.at(merged["flags"], group_ids[duplicate_indices], flags)
    return keys[first_indices], merged, group_ids


def _word_offsets(size: int) -> list[int]:
    return [*range(0, size - 8, 8), max(size - 8, 0)]


def _hash_at(
    words: np.ndarray, positions: np.ndarray, size: int, seed: np.ndarray | int = 0
) -> np.ndarray:
    """Hash ``size`` bytes at each position of a block's ``sliding_uint64`` view. Out-of-bounds hashes are arbitrary."""
    hashes = np.zeros(len(positions), np.uint64) + seed
    for batch_start in range(0, len(positions), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        clipped = positions[batch].clip(0, len(words) - size)
        for offset in _word_offsets(size):
            hashes[batch] = mix64(
                hashes[batch] + (words[clipped + offset] & LOW_BYTE_MASKS[min(size, 8)])
            )
    return hashes


def _find_anchors(
    block: Block, words: np.ndarray, config: RepeatSearchConfig
) -> _Anchors:
    size = config.anchor_bytes
    n_candidates = config.choices
    n_windows = len(words) - config.min_length + 1
    position_chunks = [np.zeros(0, np.int64)]
    first_window_chunks = [np.zeros(0, np.int64)]
    for batch_start in range(0, n_windows, _WINDOW_BATCH_SIZE):
        count = min(_WINDOW_BATCH_SIZE, n_windows - batch_start) + n_candidates - 1
        batch_words = (
            words[batch_start : batch_start + count + size]
            & LOW_BYTE_MASKS[min(size, 8)]
        )
        ranks = np.ones(count, np.uint64)
        for offset in _word_offsets(size):
            ranks += batch_words[offset : offset + count]
            ranks *= GOLDEN_GAMMA
        # Pack the position into the low bits so the minimum rank also gives the argmin, with ties going to the leftmost.
        ranks = ranks >> 16 << 16 | np.arange(count, dtype=np.uint64)
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            width = width + step
        run_starts = np.flatnonzero(run_start_mask(ranks))
        position_chunks.append(
            batch_start + (ranks[run_starts] & 0xFFFF).view(np.int64)
        )
        first_window_chunks.append(batch_start + run_starts)
    positions = np.concatenate(position_chunks)
    first_window = np.concatenate(first_window_chunks)
    positions, first_window = (
        positions[run_start_mask(positions)],
        first_window[run_start_mask(positions)],
    )

    doc_indices = block.text.owners_of(positions)
    doc_offsets = block.text.offsets
    end_window = np.minimum(
        np.append(first_window, n_windows)[1:],
        doc_offsets[doc_indices + 1] - config.min_length + 1,
    )
    first_window = np.maximum(first_window, doc_offsets[doc_indices])
    is_valid = (first_window < end_window) & block.doc_ids.is_valid().to_numpy(
        zero_copy_only=False
    )[doc_indices]
    return _Anchors(
        positions[is_valid],
        doc_indices[is_valid],
        first_window[is_valid],
        (end_window - first_window)[is_valid],
    )


def _boundary_branch_flags(
    block: Block, doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Flag contexts that cross a document boundary as branching, since they count as distinct from all others."""
    return FORKS_LEFT * (starts < block.text.offsets[doc_indices]) | FORKS_RIGHT * (
        ends > block.text.offsets[doc_indices + 1]
    )


def _emit_anchor_records(
    census: _KeyAggregator, row: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    block = Block.unpack(row["documents"][0])
    size = census.search.anchor_bytes
    context_size = census.search.choices
    words = sliding_uint64(block.text.values)
    positions, doc_indices, _, _ = _find_anchors(block, words, census.search)
    hashes = _hash_at(words, positions, size)
    yield census.records(
        census.keys(hashes),
        doc_indices,
        left=_hash_at(words, positions - context_size, context_size, hashes),
        right=_hash_at(words, positions + size, context_size).astype(np.uint8),
        flags=_boundary_branch_flags(
            block,
            doc_indices,
            positions - context_size,
            positions + size + context_size,
        ),
    )


def _is_frequent_right_branching(flags: np.ndarray) -> np.ndarray:
    return flags & (CROWDED | FORKS_RIGHT) == CROWDED | FORKS_RIGHT


def _mark_windows(
    census: _KeyAggregator, row: pa.Table, flags_of: Callable[[np.ndarray], np.ndarray]
) -> pa.Table:
    """Set the flags of each window in the block, or mark it ``DOUBTFUL`` if its anchor leaves them unresolved."""
    block = Block.unpack(row["documents"][0])
    words = sliding_uint64(block.text.values)
    anchors = _find_anchors(block, words, census.search)
    hashes = _hash_at(words, anchors.at, census.search.anchor_bytes)
    flags = flags_of(census.keys(hashes))
    is_unresolved = (flags & FORKS_LEFT > 0) | _is_frequent_right_branching(flags)
    is_resolved_shared = (flags > 0) & ~is_unresolved

    window_flags = np.zeros(len(words), np.uint8)
    window_flags[
        concat_ranges(
            anchors.first[is_resolved_shared], anchors.count[is_resolved_shared]
        )
    ] = SHARED
    window_flags[
        anchors.first[is_resolved_shared & (hashes % _ANCHORS_PER_REST == 1)]
    ] |= FORKS_LEFT
    window_flags[
        concat_ranges(anchors.first[is_unresolved], anchors.count[is_unresolved])
    ] = DOUBTFUL
    flag_columns = {
        "windows": [pa.compress(window_flags, "zstd", asbytes=True)],
        "n_doubtful": [anchors.count[is_unresolved].sum()],
    }
    return pa.table(
        {"block": row["block"], "documents": row["documents"], **flag_columns}
    )


def _iter_unresolved_windows(
    census: _KeyAggregator, block: Block, window_flags: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and keys of unresolved windows in bounded batches."""
    words = sliding_uint64(block.text.values)
    positions = np.flatnonzero(window_flags == DOUBTFUL)
    for batch_start in range(0, len(positions), _RECORDS_PER_BUCKET):
        batch_positions = positions[batch_start : batch_start + _RECORDS_PER_BUCKET]
        yield batch_positions, census.keys(
            _hash_at(words, batch_positions, census.search.min_length)
        )


def _unpack_marked_block(row: pa.Table | pa.RecordBatch) -> tuple[Block, np.ndarray]:
    block = Block.unpack(row["documents"][0])
    window_flags = pa.decompress(
        row["windows"][0].as_buffer(), len(block.text.values), "zstd"
    )
    return block, np.frombuffer(window_flags, np.uint8).copy()


def _emit_window_records(
    census: _KeyAggregator, row: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    (block, window_flags), size = _unpack_marked_block(row), census.search.min_length
    for positions, keys in _iter_unresolved_windows(census, block, window_flags):
        doc_indices = block.text.owners_of(positions)
        left, right = (
            block.text.values.take(indices, mode="clip")
            for indices in (positions - 1, positions + size)
        )
        flags = _boundary_branch_flags(
            block, doc_indices, positions - 1, positions + size + 1
        )
        yield census.records(keys, doc_indices, left=left, right=right, flags=flags)


def _extract_suffixes(
    census: _KeyAggregator, row: pa.Table, flags_of: Callable[[np.ndarray], np.ndarray]
) -> pa.Table:
    """Extract a suffix at each shared, left-branching window, up to the end of the shared text or the next split.

    Splits occur only at windows where every occurrence starts a suffix, and a suffix that starts at a split is treated
    as left-diverse. This guarantees that a truncated repeat is continued by another suffix.
    """
    (block, window_flags), config = _unpack_marked_block(row), census.search
    for positions, keys in _iter_unresolved_windows(census, block, window_flags):
        window_flags[positions] = flags_of(keys)
    is_shared = window_flags > 0
    follows_branch = np.roll(_is_frequent_right_branching(window_flags), 1)
    starts = np.flatnonzero(
        is_shared & ((window_flags & FORKS_LEFT > 0) | follows_branch)
    )
    _, run_ends = runs(is_shared)
    ends = run_ends[np.searchsorted(run_ends, starts, "right")]
    indices = np.arange(len(starts))

    is_group_start = run_start_mask(ends) | follows_branch[starts]
    group_starts = np.maximum.accumulate(indices * is_group_start)
    part_ids = (indices - group_starts) // config.most_nested + (
        starts - starts[group_starts]
    ) // config.part_bytes
    is_split = follows_branch[starts] | (run_start_mask(part_ids) & ~is_group_start)
    split_points = np.append(starts[is_split], len(window_flags))
    sizes = (
        np.minimum(ends, split_points[np.searchsorted(split_points, starts, "right")])
        - starts
        + config.min_length
        - 1
    )

    batches = [*slice_by_size(sizes, config.block_bytes)] or [slice(0)]
    suffixes = pa.concat_tables(
        _deduplicate_suffixes(block, starts[batch], sizes[batch], is_split[batch])
        for batch in batches
    )
    return suffixes.append_column("block", pa.repeat(row["block"][0], len(suffixes)))


def _deduplicate_suffixes(
    block: Block, starts: np.ndarray, sizes: np.ndarray, is_split: np.ndarray
) -> pa.Table:
    data = block.text.values
    doc_indices = block.text.owners_of(starts)
    occurrences = {
        "left": np.where(
            is_split | (starts == block.text.offsets[doc_indices]),
            DIVERSE,
            data[starts - 1].astype(np.int64),
        ),
        "text": RaggedArray(
            data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        ).to_binary(),
        "doc_id": block.doc_ids.take(doc_indices),
        "at": starts,
    }
    grouped = pa.table(occurrences).group_by(["left", "text"], use_threads=False)
    merged = grouped.aggregate([("doc_id", "min"), ("doc_id", "max"), ("at", "list")])
    return merged.rename_columns(
        {"doc_id_min": "first_doc", "doc_id_max": "last_doc", "at_list": "places"}
    )
