"""Tests for the text operator CLI. All documents and chat turns are synthetic, and the password is a dummy."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from dewline.llm.cli import main
from dewline.llm.token_store import TokenStore
from tests.llm.support import reference_token_ids, make_prose, write_tables
from tests.support import assert_same_rows

CLEAN_DOCS = [(i, make_prose(i, 100)) for i in range(100, 130)]
LOW_QUALITY_DOCS = [
    (i, make_prose(i, 100).replace(" ", "### ")) for i in range(200, 206)
]
BENCHMARK_TEXT = make_prose(999, 30)


@pytest.fixture
def job(spark, tmp_path):
    def run_job(name, source, *options):
        main(
            [
                name,
                "--input",
                str(tmp_path / source),
                "--output",
                str(tmp_path / name),
                *map(str, options),
            ]
        )

    return run_job


@pytest.fixture
def written(tmp_path):
    def read_output(table, *columns):
        return [
            tuple(row.values())
            for row in pq.read_table(tmp_path / table, columns=[*columns]).to_pylist()
        ]

    return read_output


def test_chained_filter_jobs_produce_token_store(job, written, tmp_path):
    docs_to_drop = [
        (300, f"{CLEAN_DOCS[0][1]} and more"),
        (301, f"{make_prose(301, 80)} {BENCHMARK_TEXT}"),
    ]
    documents = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        *docs_to_drop,
        (302, f"{make_prose(302, 100)} password=dummy-value"),
    ]
    labels = [
        (doc_id, int(doc_id < 200), 0)
        for doc_id, _ in CLEAN_DOCS[:10] + LOW_QUALITY_DOCS[:3]
    ]
    write_tables(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, BENCHMARK_TEXT)]
    )

    job("learn-quality", "documents.parquet", "--labels", tmp_path / "labels.parquet")
    job(
        "keep-good",
        "documents.parquet",
        "--ranker",
        tmp_path / "learn-quality/ranker.json",
    )
    job("near-dedup", "keep-good/documents")
    job(
        "decontaminate",
        "near-dedup/documents",
        "--benchmark",
        tmp_path / "benchmark.parquet",
    )
    job("redact", "decontaminate/documents")
    job("encode", "redact/documents", "--end-id", 0)

    redacted = f"{make_prose(302, 100)} [REDACTED]"
    assert_same_rows(
        written("redact/documents", "doc_id", "text"), [*CLEAN_DOCS, (302, redacted)]
    )
    assert [
        TokenStore.open(f"{tmp_path}/encode/store").get(302).tolist()
    ] == reference_token_ids([redacted], end_id=0)


def test_jobs_write_reports_sequences_and_segments(job, written, tmp_path):
    documents = [CLEAN_DOCS[0], LOW_QUALITY_DOCS[0], (300, CLEAN_DOCS[0][1])]
    turns = [
        (1, 0, "user", "hello"),
        (1, 1, "assistant", "hi"),
        (2, 0, "assistant", "unasked"),
    ]
    write_tables(tmp_path, documents=documents, conversations=turns)
    lengths = [len(ids) for ids in reference_token_ids([text for _, text in documents])]

    job("remove-repeats", "documents.parquet")
    job("rules", "documents.parquet")
    job("count", "documents.parquet", "--limits", 10, "--quantiles", 1)
    job("pack", "documents.parquet", "--end-id", 50256, "--length", 96)
    job("chat", "conversations.parquet")

    assert [
        doc_id
        for doc_id, kept in written("remove-repeats/remainders", "doc_id", "kept")
        if not kept
    ] == [300]
    assert_same_rows(
        written("rules/ledger", "doc_id", "kept"),
        [(100, True), (200, False), (300, True)],
    )
    assert ("many_symbols", 1) in written("rules/ablations", "rule", "failing_docs")
    assert written("count/truncation", "kept_tokens", "lost_tokens") == [
        (30, sum(lengths) - 30)
    ]
    assert written("count/quantiles", "length") == [(max(lengths),)]
    packed = np.frombuffer(
        b"".join(ids for (ids,) in written("pack/sequences", "ids")), "<u4"
    )
    assert np.count_nonzero(packed != 50256) == sum(lengths)
    assert {
        text for text, loss in written("chat/segments", "text", "loss") if loss
    } == {"hi", "unasked"}
    assert_same_rows(
        written("chat/verdicts", "conv_id", "accepted"), [(1, True), (2, False)]
    )


def test_rejects_input_inside_output_directory(job):
    with pytest.raises(SystemExit):
        job("redact", "redact/documents")
