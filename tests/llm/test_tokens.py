"""Tests for encoding and the length histogram, using full-text tokenization as the reference."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dewline.llm import tokens
from dewline.llm.queries import token_counts
from dewline.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_stats,
)
from dewline.llm.tokens import Encoder, Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    make_edge_case_documents,
    reference_token_ids,
    make_prose,
    read_rows,
)
from tests.support import assert_same_rows, to_tuples

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *WHITESPACE_CHARS,
        *" \n" * 10,
        "'s",
        "'",
        "ll",
        "a",
        "é",
        "1",
        "!",
        "漢",
        "😀",
        "<|endoftext|>",
    ]
)


def make_encoder_and_tokenizer(filename="byte_bpe_50k.json", special_as_text=False):
    tokenizer_json = (
        Path(Vocabulary().path).with_name(filename).read_text(encoding="utf-8")
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = special_as_text
    return Encoder(tokenizer_json, special_as_text), tokenizer


def assert_same_ids(encoder, tokenizer, texts):
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()), end_id=7)
    ] == expected


@pytest.mark.parametrize("special_as_text", [False, True])
def test_per_word_encoding_matches_tokenizer(special_as_text):
    encoder, tokenizer = make_encoder_and_tokenizer(special_as_text=special_as_text)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(
                EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=20
            ).map("".join),
            max_size=4,
        )
    )
    def check(texts):
        assert_same_ids(encoder, tokenizer, texts)

    check()


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 300)
    encoder, tokenizer = make_encoder_and_tokenizer()
    for seed in range(20):
        assert_same_ids(
            encoder, tokenizer, [make_prose(seed % 7, 50), make_prose(seed, 20)]
        )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    assert_same_ids(
        *make_encoder_and_tokenizer("word_bpe_49k.json"), EDGE_CASE_TEXTS[1:]
    )


def reference_length_histogram(lengths):
    for length in set(lengths):
        longer_lengths = [other for other in lengths if other > length]
        retained_tokens = sum(min(other, length) for other in lengths)
        cumulative_fraction = 1 - len(longer_lengths) / len(lengths)
        yield length, lengths.count(length), len(longer_lengths), sum(
            longer_lengths
        ), cumulative_fraction, retained_tokens, len(lengths), sum(lengths)


def test_histogram_supports_arbitrary_truncation_limits_and_quantiles(spark):
    rows = [
        *make_edge_case_documents(),
        *[(doc_id, make_prose(0, doc_id // 2)) for doc_id in range(85)],
    ]
    lengths = sorted(map(len, reference_token_ids(text for _, text in rows)))
    histogram = length_histogram(create_corpus_df(spark, rows), Vocabulary())
    assert_same_rows(histogram, reference_length_histogram(lengths))

    limits = [0, 1, lengths[50], lengths[50] + 1, 2048, 10**9]
    dropped_by_limit = {
        limit: [length - limit for length in lengths if length > limit]
        for limit in limits
    }
    expected = [
        (limit, len(dropped), sum(lengths) - sum(dropped), sum(dropped))
        for limit, dropped in dropped_by_limit.items()
    ]
    assert to_tuples(truncation_stats(histogram, limits)) == expected
    quantile_indices = {0.0: 0, 0.07: 6, 0.5: 49, 0.505: 50, 1.0: 99}
    assert to_tuples(length_quantiles(histogram, [*quantile_indices])) == [
        (quantile, lengths[index]) for quantile, index in quantile_indices.items()
    ]


def test_length_stats_handle_empty_corpus(spark):
    histogram = length_histogram(create_corpus_df(spark, []), Vocabulary())
    assert to_tuples(histogram) == []
    assert to_tuples(truncation_stats(histogram, [8])) == [(8, 0, 0, 0)]
    assert to_tuples(length_quantiles(histogram, [0.5])) == [(0.5, None)]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Deliberately corrupted text.
    corrupted_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert length_histogram(corrupted_df, Vocabulary()).first().length == len(
        reference_token_ids(["a�b"])[0]
    )


@pytest.mark.slow
def test_token_counts_match_reference_on_sample_corpus(spark, sample_dir):
    lengths = [
        *map(
            len,
            reference_token_ids(
                text for (text,) in read_rows(sample_dir, "documents", "text")
            ),
        )
    ]
    assert_same_rows(
        token_counts(spark, sample_dir), reference_length_histogram(lengths)
    )
