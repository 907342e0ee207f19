"""Tests for cross-document substring deduplication, checked against brute-force references."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dewline.llm.interval_tree import (
    DIVERSE,
    Suffix,
    iter_maximal_intervals,
    iter_subtrees,
)
from dewline.llm.queries import suffix_array_dedup
from dewline.llm.suffix_census import RepeatSearchConfig, find_candidate_suffixes
from dewline.llm.suffix_dedup import find_maximal_repeats, remove_repeats
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_documents,
    make_prose,
    read_rows,
)
from tests.support import assert_same_rows, to_tuples


def reference_substring_dedup(rows, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - min_length + 1):
            first_doc_ids.setdefault(text[start : start + min_length], doc_id)
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1 if doc_id is not None else 0):
            if first_doc_ids[text[start : start + min_length]] < doc_id:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def reference_maximal_repeats(texts, min_length):
    """Map each left- and right-maximal substring shared by multiple texts to all of its occurrences."""
    occurrences = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].append((doc_id, start, end))
    return {
        substring: sorted((doc_id, start) for doc_id, start, _ in spans)
        for substring, spans in occurrences.items()
        if len({doc_id for doc_id, _, _ in spans}) > 1
        and len({texts[doc_id][:start][-1:] or doc_id for doc_id, start, _ in spans})
        > 1
        and len({texts[doc_id][end : end + 1] or doc_id for doc_id, _, end in spans})
        > 1
    }


def make_overlapping_texts(seed, count, size):
    """Splice texts from earlier ones, including runs and periodic strings, so that repeats nest and overlap."""
    rng = random.Random(seed)
    texts = ["a" * size, "ab" * size, make_prose(seed, size // 4)]
    for _ in range(count):
        fragments = []
        for source in rng.choices(texts, k=rng.randint(1, 4)):
            start = rng.randrange(len(source) + 1)
            fragments += [
                source[start : start + rng.randrange(size)],
                make_prose(rng.random(), rng.choice([0, 0, 1, 9])),
            ]
        texts.append("".join(fragments))
    rng.shuffle(texts)
    return texts


@given(st.lists(st.text("ab", max_size=12).map(str.encode), max_size=4))
def test_stack_scan_finds_exactly_the_maximal_repeats(texts):
    suffixes = sorted(
        Suffix(
            text[start:], text[start - 1] if start else DIVERSE, doc_id, bytes([start])
        )
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
    )
    actual = {
        tree[node.begin].text[: node.length]: sorted(
            (leaf.doc_id, *leaf.name) for leaf in tree[node.begin : node.end]
        )
        for tree, lcp in iter_subtrees(suffixes, 2)
        for node in iter_maximal_intervals(tree, lcp)
    }
    assert actual == reference_maximal_repeats(texts, 2)


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(crowd=3, most_nested=2, part_bytes=40, block_bytes=2000),
        RepeatSearchConfig(min_length=7, crowd=1, most_nested=1, block_bytes=5000),
    ],
)
def test_remove_repeats_matches_brute_force_regardless_of_partitioning(spark, search):
    texts = [
        *make_overlapping_texts(search.crowd, 300, 300),
        "!" + make_prose(2, 29_000),
    ]
    rows = [*make_edge_case_documents(), *enumerate(texts, start=100)]
    assert_same_rows(
        remove_repeats(create_corpus_df(spark, rows), search),
        reference_substring_dedup(rows, search.min_length),
    )


def test_removes_only_cross_document_repeats_of_at_least_50_bytes(spark):
    shared = make_prose(7, 30).replace("é", "e")[:50]
    rows = [
        (1, f"<{shared}>{shared}"),
        (2, f"[{shared}]"),
        (3, f"({shared[:49]})"),
        (4, shared[:25]),
        (5, shared[25:]),
    ]
    deduplicated = dict(
        to_tuples(
            remove_repeats(create_corpus_df(spark, rows, 1)).select("doc_id", "kept")
        )
    )
    assert deduplicated == {
        **{doc_id: text.encode() for doc_id, text in rows},
        2: b"[]",
    }


def test_finds_all_occurrences_of_every_maximal_repeat(spark):
    texts = make_overlapping_texts(5, 25, 60)
    repeats_df = find_maximal_repeats(
        create_corpus_df(spark, enumerate(texts)),
        RepeatSearchConfig(12, 60_000, 10**6, block_bytes=1000),
    )
    expected = [
        (hashlib.md5(substring).hexdigest(), len(substring), *occurrence)
        for substring, occurrences in reference_maximal_repeats(
            [text.encode() for text in texts], 12
        ).items()
        for occurrence in occurrences
    ]
    assert_same_rows(repeats_df, expected)


def test_frequent_passage_yields_few_distinct_suffixes(spark):
    passage = make_prose(0, 60)
    rows = [
        (i, f"{make_prose(i, 9)}|{passage}|{make_prose(-i - 0.5, 9)}")
        for i in range(1, 2000)
    ]
    _, suffixes_df = find_candidate_suffixes(
        create_corpus_df(spark, rows), RepeatSearchConfig(crowd=100)
    )
    passage_suffixes_df = suffixes_df.filter(
        suffixes_df["text"].cast("string").startswith(f"|{passage}")
    )
    assert sum(
        len(occurrences)
        for (occurrences,) in to_tuples(passage_suffixes_df.select("places"))
    ) == len(rows)
    assert passage_suffixes_df.select("text").distinct().count() == 1


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_tables_without_text(spark, rows):
    assert_same_rows(
        remove_repeats(create_corpus_df(spark, rows)),
        [(doc_id, 0, [], b"") for doc_id, _ in rows],
    )


@pytest.mark.slow
def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    documents = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_substring_dedup(
            documents, 50
        )
    ]
    assert_same_rows(suffix_array_dedup(spark, sample_dir), expected)
