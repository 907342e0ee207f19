"""Minimal perfect hashing for 64-bit keys (Limasset et al., "Fast and Scalable Minimal Perfect Hashing").

Keys are hashed into a bit array, and each collision-free key sets its bit. Colliding keys are rehashed into the next,
smaller level. A key's slot is its bit's rank (the number of set bits before it), so n keys map to slots 0 to n - 1.
A lookup takes 1.65 probes on average, regardless of the number of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from dewline.llm.arrays import GOLDEN_GAMMA, mix64, sizes_to_offsets

# One 64-bit word of the bit array, and the number of set bits in all preceding words.
WORD_DTYPE = np.dtype([("bits", "<u8"), ("rank", "<i8")])

_BITS_PER_KEY = 2


def build_perfect_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Build the hash and return the word count of each level and the concatenated words of all levels."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("keys must all be different")
    levels = []
    while len(keys):
        n_words = -(-_BITS_PER_KEY * len(keys) // 64)
        positions = _bit_positions(keys, len(levels), n_words)
        has_single_key = np.bincount(positions, minlength=64 * n_words) == 1
        levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
        keys = keys[~has_single_key[positions]]
    bits = np.concatenate([np.zeros(0, "<u8"), *levels])
    return [*map(len, levels)], np.rec.fromarrays(
        [bits, sizes_to_offsets(np.bitwise_count(bits))[:-1]], WORD_DTYPE
    )


def find_slots(
    keys: np.ndarray,
    level_sizes: Sequence[int],
    get_words: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return each key's slot. A key outside the original key set maps to -1 or to another key's slot."""
    slots = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    level_offset = 0
    for level, n_words in enumerate(level_sizes):
        positions = _bit_positions(keys[pending], level, n_words)
        words = get_words(level_offset + (positions >> 6))
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        found = (words["bits"] & mask) != 0
        slots[pending[found]] = (
            words["rank"] + np.bitwise_count(words["bits"] & (mask - 1))
        )[found]
        pending = pending[~found]
        level_offset = level_offset + n_words
        if not len(pending):
            break
    return slots


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (
        mix64(keys + np.uint64(int(GOLDEN_GAMMA) * (level + 1) % 2**64))
        % np.uint64(64 * n_words)
    ).astype(np.int64)
