"""Tests for benchmark decontamination, checked against dynamic-programming edit distance."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dewline.llm.corpus import TABLES
from dewline.llm.decontamination import (
    NgramIndex,
    find_best_match,
    drop_contaminated,
    find_benchmark_items,
)
from dewline.llm.queries import benchmark_decontamination
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_documents,
    make_prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, to_tuples

WORD_LISTS = st.lists(st.sampled_from("abc"), max_size=25)


def reference_edit_distances(pattern, text, anywhere=True):
    """Return the last row of the DP table: the edit distance to the best substring ending at each position."""
    row = [0 if anywhere else pos for pos in range(len(text) + 1)]
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for pos, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (pattern_token != text_token),
                    prev_row[pos + 1] + 1,
                    row[pos] + 1,
                )
            )
    return row


def benchmark(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, TABLES["benchmark"]))


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distances = reference_edit_distances(pattern, text)
    assert find_best_match(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(WORD_LISTS, min_size=1, max_size=4),
    st.lists(WORD_LISTS, min_size=1, max_size=5),
    st.sampled_from([0, 20, 45]),
)
def test_ngram_index_finds_all_matches(items, texts, max_error_pct):
    index = NgramIndex(
        pa.table({"item_id": range(len(items)), "text": [*map(" ".join, items)]}),
        max_error_pct,
    )
    for text, matches in zip(
        texts, index.search(pa.array([*map(" ".join, texts)])), strict=True
    ):
        min_edits = {
            item_id: min(reference_edit_distances(item, text))
            for item_id, item in enumerate(items)
            if item
        }
        expected = {
            item_id: edits
            for item_id, edits in min_edits.items()
            if 100 * edits <= max_error_pct * len(items[item_id])
        }
        assert {item_id: distance for item_id, distance, _, _ in matches} == expected
        for item_id, distance, start, end in matches:
            assert (
                reference_edit_distances(
                    items[item_id], text[start:end], anywhere=False
                )[-1]
                == distance
            )


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_finds_edited_and_reformatted_items_and_drops_contaminated_documents(
    spark, block_bytes
):
    words = make_prose(9, 20).split()

    def with_errors(count):
        return " ".join(
            "other" if pos % 4 == 1 and pos < 4 * count else word
            for pos, word in enumerate(words)
        )

    contaminated = [
        (100, f"{make_prose(2, 30_000)} {with_errors(0)}"),
        (101, f"“{', '.join(words).upper()}”".replace(", ", "\xa0\n", 3)),
        (None, f"see {with_errors(4)} too"),
        (103, "前書き一二三四五、六七八九十あとがき"),
    ]
    clean = [
        *make_edge_case_documents(),
        (104, with_errors(5)),
        (105, " ".join(words[:10])),
        (106, " ".join(words[10:])),
    ]
    items_df = benchmark(
        spark,
        [
            (1, with_errors(0)),
            (1, with_errors(0)),
            (None, "一二三四五六七八九十"),
            (3, None),
            (4, "?!"),
        ],
    )
    docs_df = create_corpus_df(
        spark, [*contaminated, contaminated[1], *clean], partitions=1
    )

    expected = [
        (100, 1, 0, 30_000, 30_020),
        *[(101, 1, 0, 0, 20)] * 2,
        (None, 1, 4, 1, 21),
        (103, None, 0, 3, 13),
    ]
    assert_same_rows(
        find_benchmark_items(docs_df, items_df, block_bytes=block_bytes), expected
    )
    decontaminated_df = drop_contaminated(docs_df, items_df, block_bytes=block_bytes)
    assert decontaminated_df.columns == docs_df.columns
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean)


def test_empty_tables_have_no_matches(spark):
    assert find_benchmark_items(
        create_corpus_df(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    assert (
        drop_contaminated(
            create_corpus_df(spark, [(1, "a")]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_query_flags_all_verbatim_matches_with_few_extras_on_sample_corpus(
    spark, sample_dir
):
    items = read_rows(sample_dir, "benchmark", "text")
    documents = read_rows(sample_dir, "documents", "doc_id", "text")
    verbatim_ids = {
        doc_id for doc_id, text in documents if any(item in text for (item,) in items)
    }
    flags = dict(
        to_tuples(
            benchmark_decontamination(spark, sample_dir).select(
                "doc_id", "contaminated"
            )
        )
    )
    flagged_ids = {doc_id for doc_id, contaminated in flags.items() if contaminated}
    assert (
        len(flags) == len(documents)
        and verbatim_ids <= flagged_ids
        and 0 < len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
