"""Five-stage ``dewline.llm`` pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory. All but the last
return the ``documents`` columns and ignore any others. Empty input produces empty output, and text is never
truncated. Null and duplicate handling is documented per stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from dewline.llm.corpus import (
    TABLES,
    low_disk_staging,
    read_corpus_table,
    read_documents,
)
from dewline.llm.decontamination import drop_contaminated
from dewline.llm.near_dedup import drop_near_duplicates
from dewline.llm.quality_ranker import classify_quality, filter_by_quality
from dewline.llm.queries import pack_with_checksums
from dewline.llm.secret_scan import calibrate_scanner, redact_secrets
from dewline.sources.files import column_names
from dewline.sources.storage import scratch_path, store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality ranker trained on ``labels``. Only text is scored; null is treated as empty."""
    ranker, _ = classify_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_by_quality(_select_document_columns(docs), ranker)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest id per cluster linked by 80% five-word shingle overlap.

    Documents with no words never match, and rows with a null id are kept.
    """
    return drop_near_duplicates(_select_document_columns(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item, regardless of id. Rows with null or empty text are kept."""
    return drop_contaminated(
        _select_document_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for changed text. Keep all rows, including nulls."""
    redacted = redact_secrets(
        _select_document_columns(docs).withColumn("original", col("text")),
        calibrate_scanner(docs),
    )
    n_chars = when(col("text") != col("original"), length("text")).otherwise(
        col("n_chars")
    )
    return _select_document_columns(redacted.withColumn("n_chars", n_chars))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the segments. Null text yields only the EOS token."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes a Parquet table under ``output`` (default: a scratch directory)."""
    output = output or scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    with low_disk_staging(spark):
        for name, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*column_names(TABLES["documents"]))
