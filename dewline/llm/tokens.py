"""Text tokenization using the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dewline.llm.arrays import (
    RaggedArray,
    as_ragged_bytes,
    sizes_to_offsets,
    slice_by_size,
)
from dewline.llm.corpus import cache_per_worker

# Recommended input batch size for an ``Encoder``.
ENCODE_BYTES = 4 << 20

_REMEMBERED_BYTES = 12 << 20
_BYTES_PER_TOKENIZER_CALL = 64 << 10


def _default_tokenizer_path() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``. Executors need no copy of it.

    No special tokens are added. One that a text spells out becomes its id unless ``special_as_text`` is set.
    """

    path: str = field(default_factory=_default_tokenizer_path)
    special_as_text: bool = False

    def size(self) -> int:
        return max(Tokenizer.from_file(self.path).get_vocab().values()) + 1

    def encoder(self, spark: SparkSession) -> Callable[[], Encoder]:
        return cache_per_worker(
            spark,
            Encoder,
            Path(self.path).read_text(encoding="utf-8"),
            self.special_as_text,
        )


class Encoder:
    """Encodes text to exactly the same ids as the underlying tokenizer, without truncation or padding.

    A plain byte-level tokenizer starts a new token wherever whitespace follows non-whitespace. Texts are split there
    and only uncached words are encoded, which saves most of the work. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._token_bytes = _token_byte_lengths(json.loads(tokenizer_json))
        self._words = pa.array([], pa.binary())
        self._ids = RaggedArray(np.zeros(0, "<u4"), np.zeros(1, np.int64))

    def encode(self, texts: pa.Array, end_id: int | None = None) -> RaggedArray:
        """Return each text's token ids as little-endian unsigned 32-bit integers, appending ``end_id`` if given."""
        if self._token_bytes is None:
            id_lists = [
                self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                for text in texts
            ]
            ids = RaggedArray(
                np.fromiter(chain.from_iterable(id_lists), "<u4"),
                sizes_to_offsets(np.array([*map(len, id_lists)], int)),
            )
        else:
            ids = self._by_word(as_ragged_bytes(texts))
            # Arrow would otherwise retain its hash table memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()
        if end_id is None:
            return ids
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )

    def _by_word(self, text: RaggedArray) -> RaggedArray:
        boundaries = _find_word_boundaries(text)
        words = RaggedArray(text.values, boundaries).to_binary().dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        ids = self._ids.take(cache_indices).take(words.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, text.offsets)]
        )

    def _remember(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses. ``words`` must be distinct."""
        if self._words.total_values_length > _REMEMBERED_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids.take(np.arange(half))
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = words.take(cache_misses)
        word_bytes = as_ragged_bytes(new_words)
        id_chunks = [self._ids.values]
        for batch_slice in slice_by_size(word_bytes.sizes(), _BYTES_PER_TOKENIZER_CALL):
            texts = (
                new_words[batch_slice]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [texts], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, "<u4"))
        values = np.concatenate(id_chunks)
        n_cached_ids = len(self._ids.values)
        ends = n_cached_ids + np.searchsorted(
            sizes_to_offsets(self._token_bytes[values[n_cached_ids:]]),
            word_bytes.offsets[1:],
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = RaggedArray(values, np.append(self._ids.offsets, ends))
        return cache_indices


def _token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if the tokenizer cannot safely encode word by word."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if not (
        model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or {" ", "\n"} & set(token["content"])
            for token in added_tokens
        )
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _find_word_boundaries(text: RaggedArray) -> np.ndarray:
    """Return the offsets of text boundaries and of each space or line feed after a character that cannot be whitespace."""
    data = text.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # In UTF-8, all non-ASCII whitespace is either two bytes starting with C2, or three starting with E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[text.offsets] = True
    return np.flatnonzero(is_boundary)
