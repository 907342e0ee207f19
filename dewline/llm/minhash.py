"""MinHash signatures and an inverted-index similarity join within a single tile of documents."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from dewline.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64, concat_ranges
from dewline.llm.words import hash_shingles, hash_whitespace_tokens

_SHINGLE_BATCH_SIZE = 1024

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``%.

    ``coordinates`` is the signature length. ``miss_rate`` is the maximum false negative probability for a pair
    exactly at the threshold; more similar pairs are missed far less often.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.collisions_needed() == 0:
            raise ValueError(
                "percent must be from 1 to 100, and a low one needs more coordinates"
            )

    def collisions_needed(self) -> int:
        """Return the minimum number of coordinates in which two signatures must agree to form a candidate pair."""
        p, trials = self.percent / 100, self.coordinates
        pmf = (
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def largest_partner(self, size: Counts, n_shared: Counts) -> Counts:
        """Return the maximum size of a matching set, given that ``n_shared`` of ``size`` shingles occur elsewhere."""
        return (100 + self.percent) * n_shared / self.percent - size

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        return hash_shingles(
            hash_whitespace_tokens(texts), self.shingle_words
        ).distinct()

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Return one signature per set. Each entry is a minimum hash with its coordinate packed into the low bits."""
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        multipliers = (mix64((coordinates + 1) * GOLDEN_GAMMA) | 1)[:, None]
        min_hashes = np.full(
            (len(sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for row, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row,
                    (multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(
                        axis=1
                    ),
                    out=row,
                )
        coordinate_bits = (self.coordinates - 1).bit_length()
        return (min_hashes >> coordinate_bits << coordinate_bits | coordinates).view(
            np.int64
        )


def merge_tile_components(
    texts: pa.Array,
    labels: np.ndarray,
    similarity: SimilarityConfig,
    min_collisions: int,
) -> np.ndarray:
    """Merge the ``labels`` of matching texts, assigning each connected component its minimum label.

    Uses prefix filtering: signatures that agree in ``min_collisions`` coordinates must share an entry in their
    prefixes (their rarest entries). Each text therefore merges only the short posting lists of its prefix, prunes
    candidates that already have its label or fail the size filter, and counts collisions by comparing signatures
    directly instead of scanning the long lists. Remaining candidates are verified against the full shingle sets.
    """
    sets = similarity.shingle_sets(texts)
    labels = labels.copy()
    terms, frequencies = np.unique(
        similarity.signatures(sets), return_inverse=True, return_counts=True
    )[1:]
    prefixes = np.sort(frequencies[terms] * len(frequencies) + terms)[
        :, : similarity.coordinates - min_collisions + 1
    ]
    postings = prefixes * len(texts) + np.arange(len(texts))[:, None]
    index = np.sort(postings, axis=None)
    list_starts = np.searchsorted(index, prefixes * len(texts))
    n_preceding = np.searchsorted(index, postings) - list_starts
    posting_rows = index % len(texts)
    terms = terms.astype(np.int32)

    shingle_ids, doc_freqs = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )[1:]
    encoded_sets = RaggedArray(shingle_ids, sets.offsets)
    sizes = sets.sizes()
    in_current_set = np.zeros(len(doc_freqs), bool)
    max_match_sizes = similarity.largest_partner(
        sizes, RaggedArray((doc_freqs > 1)[shingle_ids], sets.offsets).sums()
    )
    for row in range(1, len(texts)):
        is_eligible = (
            (labels != labels[row])
            & (sizes <= max_match_sizes[row])
            & (max_match_sizes >= sizes[row])
        )
        if not is_eligible[:row].any():
            continue
        prefix_hits = np.bincount(
            posting_rows[concat_ranges(list_starts[row], n_preceding[row])],
            minlength=len(texts),
        )
        candidates = np.flatnonzero((prefix_hits > 0) & is_eligible)
        collisions = np.count_nonzero(terms[candidates] == terms[row], axis=1)
        ranked_candidates = candidates[
            np.argsort(-collisions)[: np.count_nonzero(collisions >= min_collisions)]
        ]
        in_current_set[encoded_sets[row]] = True
        # Verify the top candidate first, since its component often already contains all the others.
        for batch in (ranked_candidates[:1], ranked_candidates[1:]):
            batch = batch[labels[batch] != labels[row]]
            if len(batch):
                batch_sets = encoded_sets.take(batch)
                overlap = np.add.reduceat(
                    in_current_set[batch_sets.values],
                    batch_sets.offsets[:-1],
                    dtype=np.int64,
                )
                is_match = 100 * overlap >= similarity.percent * (
                    sizes[row] + sizes[batch] - overlap
                )
                labels_to_merge = np.append(labels[batch[is_match]], labels[row])
                labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                    labels_to_merge.min()
                )
        in_current_set[encoded_sets[row]] = False
    return labels
