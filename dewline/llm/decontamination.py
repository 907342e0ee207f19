"""Detect benchmark contamination using approximate string matching with a pigeonhole filter.

An item allowed k edits is split into k + 1 n-grams, so every match contains at least one of them unchanged. Exact
n-gram hits identify candidate spans, and Myers' bit-parallel algorithm computes their edit distance.
An edit is a word insertion, deletion or substitution; case, whitespace and punctuation are ignored.

The benchmark is broadcast in blocks sized by estimated bytes. Each takes one pass over the documents, with no shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, lit, pmod, size, xxhash64

from dewline.functions.columns import union_by_name
from dewline.llm.arrays import RaggedArray, merge_spans
from dewline.llm.corpus import (
    map_text,
    cache_per_worker,
    estimate_size_bytes,
    sanitized_text,
)
from dewline.llm.words import hash_normalized_words, hash_ngrams
from dewline.sources.storage import materialize

ERROR_PERCENT = 20
BLOCK_BYTES = 8 << 20

_MATCHES_SCHEMA = "array<struct<item_id: bigint, distance: bigint, start_word: bigint, end_word: bigint>>"
_PREFILTER_BITS = 22


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and the first such match's end.

    Each column of the distance matrix is encoded as two bit vectors of positive and negative vertical deltas (Myers,
    "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic Programming").
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class NgramIndex:
    """An inverted index over a block of benchmark items, keyed by n-gram length and hash."""

    def __init__(self, items: pa.Table, error_percent: int):
        self._item_ids = items["item_id"].to_pylist()
        self._words = hash_normalized_words(items["text"].combine_chunks())
        self._budgets = self._words.sizes() * error_percent // 100
        self._uses: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(dict)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        for item_index, words in enumerate(self._words):
            num_ngrams = int(self._budgets[item_index]) + 1 if len(words) else 0
            bounds = [i * len(words) // num_ngrams for i in range(num_ngrams)] + [
                len(words)
            ]
            hashes_by_width = {
                width: hash_ngrams(words, width).tolist()
                for width in set(np.diff(bounds).tolist())
            }
            for start, end in pairwise(bounds):
                ngram_hash = hashes_by_width[end - start][start]
                self._uses[end - start].setdefault(ngram_hash, []).append(
                    (item_index, start)
                )
                self._sieve[ngram_hash >> 64 - _PREFILTER_BITS] = True

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the best match of every item found in each text, by lowest edit distance and then earliest position."""
        words = hash_normalized_words(texts)
        best_matches = [{} for _ in range(len(texts))]
        for item_index, hits in self._hits(words).items():
            pattern = self._words[item_index].tolist()
            max_edits = self._budgets[item_index]
            positions = np.concatenate([pos for pos, _ in hits])
            aligned_starts = np.concatenate([pos - offset for pos, offset in hits])
            row_indices = words.owners_of(positions)
            starts = np.maximum(aligned_starts - max_edits, words.offsets[row_indices])
            ends = np.minimum(
                aligned_starts + len(pattern) + max_edits,
                words.offsets[row_indices + 1],
            )
            for start, end, row in zip(*merge_spans(starts, ends, row_indices)):
                candidate = words.values[start:end].tolist()
                distance, match_end = find_best_match(pattern, candidate)
                if distance <= max_edits and (
                    item_index not in best_matches[row]
                    or distance < best_matches[row][item_index][1]
                ):
                    _, match_length = find_best_match(
                        pattern[::-1],
                        candidate[:match_end][: -len(pattern) - distance - 1 : -1],
                    )
                    end_word = int(start - words.offsets[row]) + match_end
                    best_matches[row][item_index] = (
                        self._item_ids[item_index],
                        distance,
                        end_word - match_length,
                        end_word,
                    )
        return [list(matches.values()) for matches in best_matches]

    def _hits(self, words: RaggedArray) -> dict[int, list[tuple[np.ndarray, int]]]:
        """Return each item's exact n-gram hits as pairs of positions in ``words`` and the n-gram's offset in the item."""
        hits = defaultdict(list)
        for width, postings in self._uses.items():
            hashes = hash_ngrams(words.values, width)
            positions_by_hash = defaultdict(list)
            candidate_positions = np.flatnonzero(
                self._sieve[(hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
            )
            for position, ngram_hash in zip(
                candidate_positions.tolist(), hashes[candidate_positions].tolist()
            ):
                if ngram_hash in postings:
                    positions_by_hash[ngram_hash].append(position)
            for ngram_hash, positions in positions_by_hash.items():
                positions = np.array(positions)
                for item_index, offset in postings[ngram_hash]:
                    hits[item_index].append((positions, offset))
        return hits


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and matching item, allowing edits in up to ``error_percent`` of the item's words.

    ``distance``, ``start_word`` and ``end_word`` (exclusive) describe the closest match; ties go to the earliest. Null
    text is treated as empty, and items without words never match. IDs may be null. Benchmark items are deduplicated,
    but documents are not. Text of any length is searched in full, other columns are ignored, and the result is empty
    if either input is empty.
    """
    match_columns = _iter_block_match_columns(benchmark, error_percent, block_bytes)
    return union_by_name(
        *[documents.select("doc_id", inline(matches)) for matches in match_columns]
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop documents for which ``find_benchmark_items`` finds a match."""
    for block_index, matches in enumerate(
        _iter_block_match_columns(benchmark, error_percent, block_bytes)
    ):
        # Materialize between blocks; in a single query plan, each worker would hold all blocks in memory at once.
        documents = (materialize(documents) if block_index else documents).filter(
            size(matches) == 0
        )
    return documents


def _iter_block_match_columns(
    benchmark: DataFrame, error_percent: int, block_bytes: int
) -> Iterator[Column]:
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    spark = benchmark.sparkSession
    items = benchmark.select(
        col("item_id").cast("bigint").alias("item_id"), sanitized_text().alias("text")
    ).distinct()
    num_blocks = max(1, math.ceil(estimate_size_bytes(items) / block_bytes))
    for block_index in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_index
        ).toArrow()
        get_index = cache_per_worker(spark, NgramIndex, block_items, error_percent)
        yield map_text(
            spark,
            lambda texts, get_index=get_index: get_index().search(texts),
            _MATCHES_SCHEMA,
        )
