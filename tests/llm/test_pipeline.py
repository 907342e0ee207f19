"""Tests for the corpus pipeline on synthetic data with one case per stage. The password is a dummy."""

from __future__ import annotations

import numpy as np
import pytest

from corpus_pipeline import STAGES, run
from dewline.llm.corpus import read_corpus_table
from tests.llm.support import (
    make_edge_case_documents,
    reference_token_ids,
    make_prose,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows, to_tuples

CLEAN_DOCS = [(i, make_prose(i, 100)) for i in range(100, 130)]
LOW_QUALITY_DOCS = [
    (i, make_prose(i, 100).replace(" ", "### ")) for i in range(200, 206)
]
BENCHMARK_TEXT = make_prose(999, 30)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    near_duplicate = (300, f"{CLEAN_DOCS[0][1]} and more")
    contaminated = (301, f"{make_prose(301, 80)} {BENCHMARK_TEXT}")
    secret = (302, f"{make_prose(302, 100)} password=dummy-value")
    labels = [
        (doc_id, int((doc_id, text) in CLEAN_DOCS), 0)
        for doc_id, text in CLEAN_DOCS[:10] + LOW_QUALITY_DOCS[:3]
    ]
    documents = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        CLEAN_DOCS[1],
        near_duplicate,
        contaminated,
        secret,
    ]
    data_dir = write_tables(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, BENCHMARK_TEXT)]
    )

    chunks_df = run(spark, data_dir, output_dir := f"{tmp_path}/output")

    final_rows = [*CLEAN_DOCS, (302, f"{make_prose(302, 100)} [REDACTED]")]
    stage_rows = [
        [*CLEAN_DOCS, CLEAN_DOCS[1], near_duplicate, contaminated, secret],
        [*CLEAN_DOCS, contaminated, secret],
        [*CLEAN_DOCS, secret],
        final_rows,
    ]
    for (name, _), rows in zip(STAGES, stage_rows):
        expected = [(doc_id, text, "en", "web", len(text)) for doc_id, text in rows]
        assert_same_rows(spark.read.parquet(f"{output_dir}/{name}"), expected)
    encoded = [
        np.array(ids, "<u4").tobytes()
        for ids in reference_token_ids([text for _, text in final_rows], end_id=1)
    ]
    assert_same_rows(chunks_df.select("doc_id", "ids"), zip(dict(final_rows), encoded))


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_tables(
    spark, tmp_path, name, stage
):
    data_dir = write_tables(
        tmp_path, documents=make_edge_case_documents(), benchmark=[(1, BENCHMARK_TEXT)]
    )
    docs_df = (
        read_corpus_table(spark, data_dir, "documents")
        .replace("en", None)
        .replace("web", None)
    )

    result_df = stage(spark, with_conflicting_columns(docs_df), data_dir)

    expected_ids = [doc_id for doc_id, _ in make_edge_case_documents()]
    if name == "near_dedup":
        expected_ids = [*set(expected_ids) - {6}, None]
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df.select("doc_id"), zip(expected_ids))
    assert to_tuples(stage(spark, docs_df.limit(0), data_dir)) == []
