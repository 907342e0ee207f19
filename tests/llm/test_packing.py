"""Tests for sequence packing, using a naive first-fit reference and exact round trips."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from dewline.llm.packing import assemble_sequences, first_fit_decreasing, pack_documents
from dewline.llm.queries import sequence_packing
from dewline.llm.tokens import Vocabulary
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_documents,
    reference_token_ids,
    make_prose,
    read_rows,
)
from tests.support import assert_same_rows, to_tuples


def reference_chunks(rows, capacity):
    for (doc_id, _), ids in zip(
        rows, reference_token_ids([text for _, text in rows], end_id=1)
    ):
        for start in range(0, len(ids), capacity):
            chunk = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, start, len(chunk), len(ids), chunk.tobytes()


def count_tokens_per_sequence(chunks_df, capacity):
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(
        to_tuples(chunks_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == token_counts[sequence_id] and offset + length <= capacity
        token_counts[sequence_id] += length
    return token_counts


@given(st.lists(st.integers(1, 20), max_size=40))
def test_first_fit_decreasing_matches_linear_search(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_id = next(i for i, load in enumerate(bin_loads) if load + sizes[item] <= 20)
        expected[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += sizes[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(sizes, int), 20))))
        == expected
    )


def test_packs_each_token_once_regardless_of_partitioning(spark):
    rows = [
        *make_edge_case_documents(),
        *[(100 + i, make_prose(i, i)) for i in range(150)],
    ]
    chunks_df, repartitioned_df = (
        pack_documents(
            create_corpus_df(spark, rows, n), Vocabulary(), 64, 1, group_bytes=150_000
        )
        for n in (1, 5)
    )
    assert_same_rows(
        chunks_df.select("doc_id", "start", "length", "doc_tokens", "ids"),
        reference_chunks(rows, 64),
    )
    assert (
        len(
            {
                sequence_id >> 32
                for sequence_id in count_tokens_per_sequence(chunks_df, 64)
            }
        )
        > 1
    )
    assert_same_rows(chunks_df, repartitioned_df)


def test_packs_many_identical_rows_in_batches(spark):
    chunks_df = pack_documents(
        create_corpus_df(spark, [(None, None)] * 3000),
        Vocabulary(),
        4,
        1,
        group_bytes=2000,
    )
    assert sum(count_tokens_per_sequence(chunks_df, 4).values()) == 3000


def test_pads_sequences_unless_length_is_power_of_two(spark):
    chunks_df = pack_documents(
        create_corpus_df(spark, [(1, "a b c d e"), (2, "a b c"), (3, "")]),
        Vocabulary(),
        8,
        1,
    )
    sequences_df = (
        assemble_sequences(chunks_df, 8, pad_id=9)
        .orderBy("sequence_id")
        .drop("sequence_id")
    )
    long_ids, short_ids = reference_token_ids(["a b c d e", "a b c"], end_id=1)
    actual = [
        (np.frombuffer(ids, "<u4").tolist(), *rest)
        for ids, *rest in to_tuples(sequences_df)
    ]
    assert actual == [([*long_ids, 1, 9], [0, 6], [1, 3], 1), (short_ids, [0], [2], 0)]


def test_empty_table_has_no_chunks(spark):
    assert (
        to_tuples(pack_documents(create_corpus_df(spark, []), Vocabulary(), 8, 1)) == []
    )


def test_packs_entire_sample_corpus_with_little_padding(spark, sample_dir):
    chunks_df = sequence_packing(spark, sample_dir)
    documents = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (*row[:4], zlib.crc32(row[4])) for row in reference_chunks(documents, 2048)
    ]
    assert_same_rows(
        chunks_df.select("doc_id", "start", "length", "doc_tokens", "ids_crc32"),
        expected,
    )
    token_counts = Counter(count_tokens_per_sequence(chunks_df, 2048))
    assert token_counts.total() > 0.99 * 2048 * len(token_counts)
