"""Cross-document substring deduplication using the maximal repeats of an enhanced suffix array.

Only suffixes that can start a repeat are considered (``suffix_census``). Identical suffixes are merged before the
shuffle, then partitioned by prefix and sorted within partitions to form the suffix array. A stack-based scan of its
longest common prefix (LCP) intervals (``interval_tree``) then finds each maximal repeat with all its occurrences.

Texts are treated as UTF-8 bytes, and null text as empty. Repeats never cross text boundaries. Rows that share an id
count as one document and are not matched against each other. Rows with a null id are excluded from the search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, substring, unhex
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dewline.llm.arrays import RaggedArray, merge_spans, sizes_to_offsets
from dewline.llm.corpus import low_disk_staging, iter_text_chunks
from dewline.llm.interval_tree import Suffix, iter_maximal_intervals, iter_subtrees
from dewline.llm.suffix_census import Block, RepeatSearchConfig, find_candidate_suffixes
from dewline.sources.storage import materialize

DEFAULT_SEARCH = RepeatSearchConfig()

_DEDUPED_DOCUMENT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
_SCAN_BYTES = 1 << 20
_ROWS_PER_BATCH = 10_000


def find_maximal_repeats(
    documents: DataFrame, config: RepeatSearchConfig = DEFAULT_SEARCH
) -> DataFrame:
    """Return every occurrence of each maximal repeat shared by multiple documents.

    Each row identifies ``length`` bytes at offset ``start`` in ``doc_id``. ``repeat_id`` is the MD5 of those bytes.
    See ``RepeatSearchConfig`` for when a repeat is split into parts.
    """
    cogrouped = _scan_subtrees(
        documents, config, _list_repeats, "repeat_id string, length bigint"
    )
    return cogrouped.applyInArrow(
        _locate_repeats, "repeat_id string, length bigint, doc_id bigint, start bigint"
    )


def remove_repeats(
    documents: DataFrame, config: RepeatSearchConfig = DEFAULT_SEARCH
) -> DataFrame:
    """Deduplicate repeats, keeping each only in the lowest-id document that contains it.

    Returns, for every input row, its ``doc_id``, the text size ``n_bytes``, the merged ``spans`` of removed bytes, and
    the ``kept`` bytes, which may begin or end mid-character. Repeats are detected in the input, not in the remainder.

    Null and empty texts have nothing removed, and long texts are searched in full. Rows with a null id are unchanged,
    and rows that share an id are not deduplicated against each other. Other columns are ignored, and empty input
    returns no rows.
    """
    cogrouped = _scan_subtrees(
        documents,
        config,
        _longest_prior_repeats,
        "first_doc bigint, first_loses bigint, others_lose bigint",
    )
    return cogrouped.applyInArrow(_remove_repeated_spans, _DEDUPED_DOCUMENT_SCHEMA)


def _scan_subtrees(
    documents: DataFrame,
    config: RepeatSearchConfig,
    process_subtree: Callable[[Sequence[Suffix], Sequence[int]], Iterator[tuple]],
    fields_ddl: str,
) -> PandasCogroupedOps:
    """Cogroup each block with its suffix positions (``places``) and the fields that ``process_subtree`` emits for them."""
    schema = StructType.fromDDL(f"name binary, {fields_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            process_subtree(*tree)
            for tree in iter_subtrees(_iter_leaf_suffixes(batches), config.min_length)
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    blocks, suffixes = find_candidate_suffixes(documents, config)
    keyed = suffixes.withColumn(
        "name", unhex(md5(concat(col("left").cast("string"), lit(":"), "text")))
    )
    distinct_suffixes = keyed.groupBy("name", "left", "text").agg(
        F.min("first_doc"), F.max("last_doc")
    )
    suffix_array = distinct_suffixes.repartition(
        substring("text", 1, config.min_length)
    ).sortWithinPartitions("text")
    matches = (
        keyed.select("name", "block", "places")
        .join(suffix_array.mapInArrow(scan_partition, schema), "name")
        .drop("name")
    )
    with low_disk_staging(documents.sparkSession):
        return blocks.groupBy("block").cogroup(materialize(matches).groupBy("block"))


def _iter_leaf_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Suffix]:
    """Yield each distinct suffix for its first document and, if different, its last, which represents all the others."""
    for chunk in iter_text_chunks(batches, _SCAN_BYTES):
        for name, left, text, first_doc, last_doc in zip(
            *[column.to_numpy(False).tolist() for column in chunk.columns]
        ):
            yield Suffix(text, left, first_doc, name)
            if last_doc != first_doc:
                yield Suffix(text, left, last_doc, name)


def _list_repeats(
    suffixes: Sequence[Suffix], shared: Sequence[int]
) -> Iterator[tuple[bytes, str, int]]:
    for repeat in iter_maximal_intervals(suffixes, shared):
        repeat_id = hashlib.md5(
            suffixes[repeat.begin].text[: repeat.length]
        ).hexdigest()
        for name in {suffix.name for suffix in suffixes[repeat.begin : repeat.end]}:
            yield name, repeat_id, repeat.length


def _longest_prior_repeats(
    suffixes: Sequence[Suffix], shared: Sequence[int]
) -> Iterator[tuple[bytes, int, int, int]]:
    """Yield each suffix's longest match length in a lower-id document, for its first document and for the others."""
    match_lengths = [0] * len(suffixes)
    for repeat in iter_maximal_intervals(suffixes, shared):
        for index in range(repeat.begin, repeat.end):
            if not match_lengths[index] and suffixes[index].doc_id > repeat.first_doc:
                match_lengths[index] = repeat.length
    by_name = {}
    for suffix, length in zip(suffixes, match_lengths):
        by_name.setdefault(suffix.name, [suffix.doc_id, length, length])[-1] = length
    return ((name, *row) for name, row in by_name.items() if row[-1])


def _explode_positions(found: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Explode ``places``, returning the flattened positions and the parent row of each."""
    positions = found["places"].combine_chunks()
    return positions.flatten().to_numpy(), found.drop_columns(["block", "places"]).take(
        pc.list_parent_indices(positions)
    )


def _locate_repeats(row: pa.Table, found: pa.Table) -> pa.Table:
    (doc_ids, text), (positions, repeats) = Block.unpack(
        row["documents"][0]
    ), _explode_positions(found)
    doc_indices = text.owners_of(positions)
    return repeats.append_column("doc_id", doc_ids.take(doc_indices)).append_column(
        "start", [positions - text.offsets[doc_indices]]
    )


def _remove_repeated_spans(row: pa.Table, found: pa.Table) -> pa.Table:
    (doc_ids, text), (positions, matches) = Block.unpack(
        row["documents"][0]
    ), _explode_positions(found)
    doc_indices = text.owners_of(positions)
    is_first = doc_ids.take(doc_indices).to_numpy() == matches["first_doc"].to_numpy()
    lengths = np.where(is_first, matches["first_loses"], matches["others_lose"])
    starts, ends, doc_indices = merge_spans(
        *[
            values[lengths > 0]
            for values in (positions, positions + lengths, doc_indices)
        ]
    )
    run_lengths = np.diff(
        np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(text.values)]]
        )
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    span_offsets = np.searchsorted(doc_indices, np.arange(len(text) + 1))
    doc_starts = text.offsets[doc_indices]
    bounds = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": text.sizes(),
            "spans": pa.ListArray.from_arrays(
                pa.array(span_offsets, pa.int32()), bounds
            ),
            "kept": RaggedArray(
                text.values[keep_mask],
                text.offsets - sizes_to_offsets(ends - starts)[span_offsets],
            ).to_binary(),
        }
    )
