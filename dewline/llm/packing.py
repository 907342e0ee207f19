"""Pack documents into training sequences using first-fit decreasing within randomised groups.

A seeded hash partitions documents into groups of roughly equal size, regardless of source or order. Each group is
encoded and packed independently, so the job needs only one shuffle and task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from dewline.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from dewline.llm.corpus import select_id_and_text, estimate_size_bytes, iter_text_chunks
from dewline.llm.tokens import ENCODE_BYTES, Encoder, Vocabulary

_PIECE_SCHEMA = "sequence_id bigint, offset bigint, doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
_SEQUENCES_PER_GROUP = 1 << 36


class FirstFitBins:
    """Equal-capacity bins indexed by a tournament tree whose nodes store the maximum free space in their subtree."""

    def __init__(self, count: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(count - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, in logarithmic time. Return the bin index and offset."""
        free_space, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node >> 1:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


def first_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset. Items of equal size are placed in input order."""
    bins = FirstFitBins(len(sizes), capacity)
    placements = np.empty((2, len(sizes)), np.int64)
    for index in np.argsort(-sizes, kind="stable").tolist():
        placements[:, index] = bins.place(int(sizes[index]))
    return placements[0], placements[1]


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    eos_id: int,
    group_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    A piece covers ``length`` of a document's ``doc_tokens`` tokens from ``start``, placed at ``offset`` in
    ``sequence_id``. ``ids`` stores the token ids as little-endian unsigned 32-bit integers. Each document ends with
    ``eos_id`` and is split, into full sequences plus a remainder, only if it exceeds ``capacity``. Sequence ids are
    unique but not consecutive.

    Rows with null or duplicate ids are packed too, and a null or empty text encodes to just ``eos_id``. Pieces of
    equal length are placed in ``doc_id`` order. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(documents)
    get_encoder = vocabulary.encoder(documents.sparkSession)
    n_groups = max(1, math.ceil(estimate_size_bytes(texts) / group_bytes))

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_sequence_id = key[0].as_py() * _SEQUENCES_PER_GROUP
        for table in _iter_bounded_tables(batches, 2 * group_bytes):
            pieces = _pack_rows(
                table, get_encoder(), capacity, eos_id, next_sequence_id
            )
            next_sequence_id = int(pieces["sequence_id"].to_numpy().max()) + 1
            yield pieces

    with_group = texts.withColumn(
        "group", pmod(xxhash64(lit(seed), "doc_id", "text"), lit(n_groups))
    )
    return with_group.groupBy("group").applyInArrow(pack_group, _PIECE_SCHEMA)


def _iter_bounded_tables(
    batches: Iterable[pa.RecordBatch], flush_bytes: int
) -> Iterator[pa.Table]:
    """Yield a group's rows as one table, or as several if many identical rows (which share a hash) skew the group."""
    buffer = []
    for chunk in iter_text_chunks(batches, flush_bytes):
        buffer.append(chunk)
        if sum(batch.nbytes for batch in buffer) >= flush_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_rows(
    table: pa.Table,
    encoder: Encoder,
    capacity: int,
    eos_id: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    encoded = [
        encoder.encode(chunk["text"], eos_id)
        for chunk in iter_text_chunks(table.to_batches(), ENCODE_BYTES)
    ]
    doc_tokens = np.concatenate([ids.sizes() for ids in encoded])
    n_pieces = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
    starts = concat_ranges(0, n_pieces) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    bins, offsets = first_fit_decreasing(lengths, capacity)
    return pa.record_batch(
        {
            "sequence_id": first_sequence_id + bins,
            "offset": offsets,
            "doc_id": table["doc_id"].take(doc_indices).combine_chunks(),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": RaggedArray(
                np.concatenate([ids.values for ids in encoded]),
                sizes_to_offsets(lengths),
            ).to_binary(),
        }
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its ``ids``, the ``offsets`` and ``doc_ids`` of its pieces, and ``n_padding``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("filled")
    )
    n_padding = when(bit_count("filled") == 1, 0).otherwise(capacity - col("filled"))
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), n_padding.cast("int"))
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        concat(ids, padding).alias("ids"),
        col("parts.offset").alias("offsets"),
        col("parts.doc_id").alias("doc_ids"),
        n_padding.alias("n_padding"),
    )
