"""Tests for the token store, using exact write/read round trips."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest

from dewline.llm import token_store
from dewline.llm.perfect_hash import build_perfect_hash, find_slots
from dewline.llm.queries import token_store_round_trip
from dewline.llm.token_store import TokenStore, look_up_tokens, write_token_store
from dewline.llm.tokens import Vocabulary
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_documents,
    reference_token_ids,
    make_prose,
    read_rows,
)
from tests.support import assert_same_rows, to_tuples


def reference_token_layout(rows):
    texts = dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
    token_ids = reference_token_ids(texts.values(), end_id=0)
    starts = accumulate(map(len, token_ids), initial=0)
    return [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, start, ids in zip(texts, starts, token_ids)
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_builds_minimal_perfect_hash(count):
    keys = np.arange(count, dtype=np.uint64)
    levels, words = build_perfect_hash(keys)
    assert sorted(find_slots(keys, levels, words.take).tolist()) == list(range(count))
    assert 64 * len(words) <= 4 * count + 256


def test_documents_round_trip_by_key_and_are_sorted_in_raw_shards(spark, tmp_path):
    rows = [*make_edge_case_documents(), (2**63 - 1, "last"), (-(2**63), "first")]
    rows += [(i * 977, make_prose(i, i)) for i in range(1, 200)]
    expected = reference_token_layout(rows)
    path = tmp_path / "a store"
    write_token_store(
        create_corpus_df(spark, rows),
        str(path),
        Vocabulary(),
        0,
        shard_text_bytes=50_000,
        keys_per_part=3,
    )
    store = TokenStore.open(str(path))

    shards = sorted((path / "tokens").iterdir())
    raw_tokens = np.concatenate([np.fromfile(shard, store.id_type) for shard in shards])
    assert len(shards) > 4 and raw_tokens.astype("<u4").tobytes() == b"".join(
        ids for *_, ids in expected
    )
    assert (store.n_documents, store.n_tokens) == (len(expected), len(raw_tokens))
    unmatched_rows = [(doc_id, None) for doc_id in range(100, 900)]
    assert_same_rows(
        look_up_tokens(store, create_corpus_df(spark, rows + unmatched_rows)), expected
    )
    assert_same_rows(
        look_up_tokens(
            store, create_corpus_df(spark, [(row[0], "") for row in expected[::50]])
        ),
        expected[::50],
    )
    assert [store.get(doc_id).tobytes() for doc_id, *_ in expected] == [
        ids for *_, ids in expected
    ]
    assert store.get(100) is None


def test_point_lookup_reads_few_bytes(spark, tmp_path, monkeypatch):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "concat('number ', id) AS text"
    )
    store = write_token_store(docs_df, f"{tmp_path}/s", Vocabulary(), end_id=70_000)
    bytes_read = []
    original_read_ranges = token_store._read_ranges

    def counting_read_ranges(file, starts, sizes):
        bytes_read.append(sizes.sum())
        return original_read_ranges(file, starts, sizes)

    monkeypatch.setattr(token_store, "_read_ranges", counting_read_ranges)
    assert [store.get(12_345).tolist()] == reference_token_ids(
        ["number 12345"], end_id=70_000
    )
    assert sum(bytes_read) < 400


def test_shard_write_is_atomic_and_idempotent(tmp_path):
    shard = tmp_path / "000000.bin"
    with pytest.raises(OSError), token_store._open_atomic_output(str(shard)) as file:
        file.write(b"wh")
        raise OSError("lost the executor")
    assert not shard.exists()
    for _ in range(2):
        with token_store._open_atomic_output(str(shard)) as file:
            file.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("*.bin")] == [b"whole"]


def test_empty_store_returns_no_rows_and_cannot_be_overwritten(spark, tmp_path):
    store = write_token_store(
        create_corpus_df(spark, []), f"{tmp_path}/s", Vocabulary(), 0
    )
    assert to_tuples(look_up_tokens(store, create_corpus_df(spark, [(1, "x")]))) == []
    with pytest.raises(FileExistsError):
        write_token_store(create_corpus_df(spark, []), f"{tmp_path}/s", Vocabulary(), 0)


@pytest.mark.slow
def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = reference_token_layout(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        token_store_round_trip(spark, sample_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )
