"""Corpus token statistics computed from an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. Totals, quantiles and truncation statistics are
derived from suffix sums over those rows. A corpus of N tokens has at most about sqrt(2N) distinct lengths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    floor,
    inline,
    lit,
    when,
)

from dewline.functions.columns import rows_before_current, record, total
from dewline.llm.corpus import select_id_and_text, iter_text_chunks
from dewline.llm.tokens import ENCODE_BYTES, Vocabulary
from dewline.sources.storage import materialize

_LENGTHS_PER_BAND = 256


def length_histogram(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per distinct document ``length`` in tokens, or no rows for empty input.

    ``n_docs`` counts documents of that length, ``longer_docs`` counts longer ones, and ``longer_tokens`` sums the
    longer ones' tokens. ``share_within`` is the fraction of ``total_docs`` that fit in a context of that length, and
    ``truncated_tokens`` is how many of the ``total_tokens`` remain after truncating every document to it.

    All rows are counted, including those with null or duplicate ids. Null text has length 0, long texts are counted
    in full, and other columns are ignored.
    """
    get_encoder = vocabulary.encoder(documents.sparkSession)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, ENCODE_BYTES):
            yield pa.record_batch(
                {"length": get_encoder().encode(chunk["text"]).sizes()}
            )

    length = col("length")
    n_docs = col("n_docs")
    longer_docs = col("longer_docs")
    lengths = (
        select_id_and_text(documents)
        .select("text")
        .mapInArrow(count_tokens, "length bigint")
    )
    counts = materialize(lengths.groupBy(length).agg(count("*").alias("n_docs")))
    totals = counts.agg(total(n_docs), total(length * n_docs)).first()
    total_docs, total_tokens = (lit(value).cast("bigint") for value in totals)
    return _with_suffix_sums(
        counts, longer_docs=n_docs, longer_tokens=length * n_docs
    ).withColumns(
        {
            "share_within": (total_docs - longer_docs) / total_docs,
            "truncated_tokens": total_tokens
            - col("longer_tokens")
            + length * longer_docs,
            "total_docs": total_docs,
            "total_tokens": total_tokens,
        }
    )


def truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the number of documents truncated, tokens kept and tokens lost at each ``context_limit``."""

    def build_stats(limit: int) -> Column:
        def suffix_sum(row_value: Column, suffix_sum_column: str) -> Column:
            return coalesce(
                F.max(when(col("length") > limit, row_value + col(suffix_sum_column))),
                lit(0),
            )

        truncated_docs = suffix_sum(col("n_docs"), "longer_docs")
        lost_tokens = (
            suffix_sum(col("n_docs") * col("length"), "longer_tokens")
            - limit * truncated_docs
        )
        kept_tokens = coalesce(F.max("total_tokens"), lit(0)) - lost_tokens
        return record(
            context_limit=lit(limit).cast("bigint"),
            cut_docs=truncated_docs,
            kept_tokens=kept_tokens,
            lost_tokens=lost_tokens,
        )

    return histogram.agg(array(*map(build_stats, limits)).alias("answers")).select(
        inline("answers")
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``length`` that covers each ``share`` of the documents, or null if there are no documents."""
    total_docs = histogram.agg(total("n_docs")).first()[0]

    def build_quantile(probability: float) -> Column:
        max_longer_docs = total_docs - math.ceil(
            Fraction(str(probability)) * total_docs
        )
        length = F.min(when(col("longer_docs") <= max_longer_docs, col("length")))
        return record(share=lit(float(probability)), length=length)

    return histogram.agg(
        array(*map(build_quantile, probabilities)).alias("answers")
    ).select(inline("answers"))


def _with_suffix_sums(counts: DataFrame, **values: Column) -> DataFrame:
    """Add each value's sum over all greater lengths: a running sum within its band plus the few higher bands' totals."""

    def sum_preceding(value: Column | str, window: WindowSpec) -> Column:
        return coalesce(F.sum(value).over(rows_before_current(window)), lit(0))

    banded = counts.withColumn("band", floor(col("length") / _LENGTHS_PER_BAND))
    band_totals = banded.groupBy("band").agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    band_offsets = band_totals.withColumns(
        {name: sum_preceding(name, Window.orderBy(desc("band"))) for name in values}
    )
    band_window = Window.partitionBy("band").orderBy(desc("length"))
    sums = {
        name: col(name) + sum_preceding(value, band_window)
        for name, value in values.items()
    }
    return banded.join(band_offsets, "band").withColumns(sums).drop("band")
