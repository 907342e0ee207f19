"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dewline.llm import near_dedup
from dewline.llm.minhash import SimilarityConfig
from dewline.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from dewline.llm.queries import minhash_near_dedup
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_documents,
    make_prose,
    read_rows,
)
from tests.support import assert_same_rows, to_tuples


def reference_duplicate_groups(rows, threshold_pct):
    shingle_sets, sizes = [], defaultdict(int)
    for doc_id, text in (row for row in rows if row[0] is not None):
        words = (text or "").encode().lower().split()
        shingles = {
            b" ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        shingle_sets.append((doc_id, shingles))
        sizes[doc_id] = max(sizes[doc_id], len(shingles))
    roots = {doc_id: doc_id for doc_id in sizes}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if (
            overlap
            and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
            and roots[left_id] != roots[right_id]
        ):
            low, high = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [(doc_id, size, roots[doc_id]) for doc_id, size in sizes.items()]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = make_prose(rng.random(), 1)
    return " ".join(words)


def make_near_duplicate_chains(seed, count):
    """Generate chains of edited copies, many linked only transitively or just below the similarity threshold."""
    rng = random.Random(seed)
    texts = [make_prose(seed, 150)]
    for _ in range(count):
        texts.append(
            apply_random_edits(
                rng.choice(texts[: rng.choice([1, 4, len(texts)])]),
                rng.randint(0, 4),
                rng,
            )
        )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "tile_seats"), [(85, 1024), (85, 16), (80, 7)])
def test_groups_match_brute_force_regardless_of_tile_size(spark, percent, tile_seats):
    short_texts = [
        "One two",
        "ONE\ttwo\n",
        "one two three",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    texts = [
        *make_near_duplicate_chains(percent, 200),
        *make_near_duplicate_chains(tile_seats, 30),
        *short_texts,
        make_prose(2, 29_000),
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(texts, start=100),
        (1000, make_prose(3, 20)),
        (1001, make_prose(4, 25)),
    ]
    groups_df = find_near_duplicate_groups(
        create_corpus_df(spark, rows), SimilarityConfig(percent), tile_seats
    )
    assert_same_rows(groups_df, reference_duplicate_groups(rows, percent))


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, make_prose(1, 104)),
        (2, make_prose(1, 89)),
        (3, make_prose(2, 104)),
        (4, make_prose(2, 88)),
    ]
    groups_df = find_near_duplicate_groups(
        create_corpus_df(spark, rows), SimilarityConfig(85)
    )
    assert_same_rows(groups_df, [(1, 100, 1), (2, 85, 1), (3, 100, 3), (4, 84, 4)])


def make_templated_documents(count):
    """Generate documents with 79% pairwise Jaccard similarity, so that they all form candidate pairs."""
    return [
        (i, f"{make_prose(1, 154)} {make_prose(100 + i, 20)}") for i in range(count)
    ]


def test_large_group_just_below_threshold_skips_pairwise_comparison(spark, monkeypatch):
    original_link = near_dedup._link
    tile_row_counts = []

    def counting_link(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_link(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_link", counting_link)
    groups_df = find_near_duplicate_groups(
        create_corpus_df(spark, make_templated_documents(300)),
        SimilarityConfig(85),
        tile_seats=8,
    )
    assert_same_rows(groups_df, [(doc_id, 170, doc_id) for doc_id in range(300)])
    assert tile_row_counts[0] >= 300 and sum(tile_row_counts[1:]) == 0


def test_links_pairs_at_threshold_across_tiles_of_large_group(spark):
    # The two documents in a pair have 185 shingles each, 170 of them shared.
    paired_texts = [
        f"{make_prose(1, 154)} {make_prose(500 + i // 2, 20)} {make_prose(600 + i, 15)}"
        for i in range(40)
    ]
    rows = [
        *make_templated_documents(100),
        *enumerate(paired_texts, start=1000),
        (2000, make_prose(1, 130)),
    ]
    expected = reference_duplicate_groups(rows, 85)
    assert sum(doc_id != root for doc_id, _, root in expected) == 20
    assert_same_rows(
        find_near_duplicate_groups(
            create_corpus_df(spark, rows), SimilarityConfig(85, coordinates=12), 4
        ),
        expected,
    )


def test_minhash_collisions_follow_binomial_distribution():
    config = SimilarityConfig(85)
    texts = pa.array(
        [make_prose(seed, size) for seed in range(1500) for size in (104, 89)]
    )
    signatures = config.signatures(config.shingle_sets(texts))
    collisions = np.count_nonzero(signatures[::2] == signatures[1::2], axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.85, abs=0.4)
    assert collisions.std() == pytest.approx(math.sqrt(128 * 0.85 * 0.15), rel=0.08)
    assert collisions.min() > config.collisions_needed()


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_prose(1, 100)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (4, None),
        (5, None),
        (None, text),
    ]
    docs_df = create_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), rows[2:])


def test_empty_table_has_no_groups(spark):
    assert to_tuples(find_near_duplicate_groups(create_corpus_df(spark, []))) == []


@pytest.mark.slow
def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = reference_duplicate_groups(
        read_rows(sample_dir, "documents", "doc_id", "text"), 85
    )
    assert_same_rows(
        minhash_near_dedup(spark, sample_dir),
        [(*row, row[0] == row[2]) for row in expected],
    )
