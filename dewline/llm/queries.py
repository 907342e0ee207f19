"""Named corpus queries. Each takes a SparkSession and the data directory, and processes its entire input table.

The queries summarize each document with counts and hashes. Call the operators directly for the texts, spans and IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    crc32,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
    zeroifnull,
)

from dewline.functions.columns import record, with_struct_fields
from dewline.llm.chat_format import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_segments,
    render_conversations,
)
from dewline.llm.corpus import read_corpus_table, read_documents
from dewline.llm.decontamination import find_benchmark_items
from dewline.llm.minhash import SimilarityConfig
from dewline.llm.near_dedup import find_near_duplicate_groups
from dewline.llm.packing import pack_documents
from dewline.llm.quality_ranker import classify_quality
from dewline.llm.quality_rules import BASE_POLICY, apply_policy, evaluate_rules
from dewline.llm.secret_scan import PATTERN_KINDS, calibrate_scanner, find_secrets
from dewline.llm.suffix_dedup import remove_repeats
from dewline.llm.token_counts import length_histogram
from dewline.llm.token_store import TokenStore, look_up_tokens, write_token_store
from dewline.llm.tokens import Vocabulary
from dewline.sources.storage import scratch_path

SEQUENCE_TOKENS = 2048
PACKED_END_ID = 1
STORED_END_ID = 0


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing substrings of 50+ bytes that also occur in a document with a lower ID."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _count("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document lengths in tokens, with the quantile and truncated token total at each length."""
    return length_histogram(read_documents(spark, data_dir), Vocabulary())


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails the base policy, and whether it passes the current policy."""
    results = apply_policy(evaluate_rules(read_documents(spark, data_dir))).withColumn(
        "base_failed", ~BASE_POLICY.keeps()
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", "failures", "policy"
    )


def chat_round_trip(
    conversations: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Render conversations, parse them back, and hash the parsed turns and the text that contributes to the loss."""
    rendered = render_conversations(format_segments(conversations, template), template)
    text = col("text")
    loss_segments = F.filter("segments", lambda segment: segment["loss"])["text"]
    loss_text = template.unescape(array_join(loss_segments, ""))
    parsed = with_struct_fields(
        rendered, record(turns=template.parse(text), trained=loss_text)
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        _count("turns").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length(text).cast("bigint").alias("formatted_chars"),
        "first_violation",
        "accepted",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels for a third of the IDs are ``held_out`` for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    _, scores = classify_quality(read_documents(spark, data_dir), train_labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and count the benchmark items in each document, allowing up to 20% of an item's words to differ."""
    matches = find_benchmark_items(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    closest_match = F.min(struct("distance", "item_id"))
    matches_by_doc = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), closest_match.alias("best")
    )
    return (
        read_corpus_table(spark, data_dir, "documents")
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("n_items").alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            col("best.item_id").alias("closest_item"),
            col("best.distance").alias("distance"),
        )
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash of the regex-matched spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    documents = read_documents(spark, data_dir)
    return find_secrets(documents, calibrate_scanner(documents)).select(
        "doc_id",
        *[_count(filter_spans(kind)).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read each back through the index, and checksum its token IDs."""
    path = f"{scratch_path(spark, 'tokens')}/store"
    store = write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        path,
        Vocabulary(),
        STORED_END_ID,
    )
    stored_tokens = look_up_tokens(
        TokenStore.open(store.path), read_corpus_table(spark, data_dir, "documents")
    )
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token ID checksum."""
    return pack_with_checksums(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Run ``pack_documents`` with the default vocabulary, sequence length and EOS ID, and checksum each chunk."""
    chunks = pack_documents(documents, Vocabulary(), SEQUENCE_TOKENS, PACKED_END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 85% similarity of five-word shingles, marking the first of each as kept."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(percent=85)
    )
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def _count(items: Column | str) -> Column:
    return size(items).cast("bigint")
