"""Tests for query results when each task's first attempt fails, simulating executor loss."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from dewline.llm import queries
from dewline.llm.arrays import RaggedArray
from tests.llm.support import make_edge_case_documents, make_prose, write_tables
from tests.support import assert_same_rows, to_tuples


@pytest.mark.parametrize(
    "query",
    [
        queries.token_store_round_trip,
        queries.sequence_packing,
        queries.minhash_near_dedup,
        queries.suffix_array_dedup,
    ],
)
def test_task_retry_produces_same_rows(spark, tmp_path, monkeypatch, query):
    data_dir = write_tables(
        tmp_path,
        documents=[*make_edge_case_documents(), (60, f"{make_prose(1, 40)} more")],
    )
    expected = to_tuples(query(spark, data_dir))
    original_sizes = RaggedArray.sizes

    def fail_first_attempt(array):
        context = TaskContext.get()
        if context and context.attemptNumber() == 0:
            (tmp_path / f"lost-{context.taskAttemptId()}").touch()
            raise OSError("made-up loss of a task")
        return original_sizes(array)

    # The library is pickled by value, so this patch also reaches the executors.
    monkeypatch.setattr(RaggedArray, "sizes", fail_first_attempt)
    assert_same_rows(query(spark, data_dir), expected)
    assert any(tmp_path.glob("lost-*"))
