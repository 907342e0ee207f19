"""64-bit hashing of the words, n-grams and shingles in a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dewline.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    as_ragged_bytes,
    hash_slices,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each token."""
    text = as_ragged_bytes(pc.ascii_lower(texts))
    data = text.values
    return _hash_words(
        text, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), text.offsets
    )


def hash_normalized_words(texts: pa.Array) -> RaggedArray:
    """Hash words, ignoring case, whitespace and punctuation. Each Chinese or Japanese character counts as a word."""
    text = as_ragged_bytes(pc.utf8_lower(texts))
    data = text.values
    word_mask = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    lead_offsets = np.flatnonzero(data >= 0xC0)
    first_byte = data[lead_offsets]
    second_byte = data[lead_offsets + 1]
    # Match by UTF-8 prefix: symbols U+0080 to U+00BF, the punctuation blocks at U+2000 and U+3000, and U+3000 to U+9FFF.
    symbols = lead_offsets[first_byte == 0xC2]
    punctuation = lead_offsets[
        ((first_byte == 0xE2) & (second_byte <= 0x81))
        | ((first_byte == 0xE3) & (second_byte == 0x80))
    ]
    ideographs = lead_offsets[(first_byte >= 0xE3) & (first_byte <= 0xE9)]
    word_mask[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = False
    return _hash_words(
        text, word_mask, np.concatenate([text.offsets, ideographs, ideographs + 3])
    )


def _hash_words(
    text: RaggedArray, word_mask: np.ndarray, split_offsets: np.ndarray
) -> RaggedArray:
    """Hash each contiguous run of bytes selected by ``word_mask``, splitting runs at ``split_offsets``."""
    is_boundary = np.ones(len(word_mask) + 1, bool)
    is_boundary[1:-1] = ~(word_mask[:-1] & word_mask[1:])
    is_boundary[split_offsets] = True
    starts = np.flatnonzero(word_mask & is_boundary[:-1])
    ends = np.flatnonzero(word_mask & is_boundary[1:]) + 1
    return RaggedArray(
        hash_slices(text.values, starts, ends), np.searchsorted(starts, text.offsets)
    )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full sliding window of ``ngram_size`` words."""
    hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + len(hashes)]
    return mix64(hashes)


def hash_shingles(word_hashes: RaggedArray, shingle_size: int) -> RaggedArray:
    """Hash each text's shingles of ``shingle_size`` words. A shorter text yields one shingle, or none if it has no words."""
    sizes = word_hashes.sizes()
    starts = sizes_to_offsets(np.maximum(sizes, shingle_size))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], sizes)] = word_hashes.values
    counts = np.maximum(sizes - shingle_size + 1, np.minimum(sizes, 1))
    return RaggedArray(
        hash_ngrams(padded, shingle_size)[concat_ranges(starts[:-1], counts)],
        sizes_to_offsets(counts),
    )
