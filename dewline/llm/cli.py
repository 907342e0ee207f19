"""CLI for the text operators. Each operator has a subcommand that writes its tables under ``--output``.

Filtering and redaction commands write a ``documents`` table that preserves all input columns, so they can be chained.
"""

from __future__ import annotations

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from dewline.llm import (
    chat_format,
    decontamination,
    packing,
    quality_ranker,
    quality_rules,
    secret_scan,
    token_counts,
)
from dewline.llm.minhash import SimilarityConfig
from dewline.llm.near_dedup import DEFAULT_SIMILARITY, drop_near_duplicates
from dewline.llm.queries import SEQUENCE_TOKENS
from dewline.llm.suffix_dedup import remove_repeats
from dewline.llm.token_store import write_token_store
from dewline.llm.tokens import Vocabulary
from dewline.session import STARTUP_SETTINGS, configure
from dewline.sources.storage import Folder, store

Command = Callable[[DataFrame, Namespace], None]

_OPTIONS = {
    "input": {
        "required": True,
        "help": "a Parquet table with doc_id and text, or for chat one of turns",
    },
    "output": {"required": True, "help": "the folder for the job's tables"},
    "labels": {
        "required": True,
        "help": "a table of doc_id and quality, 1 for good and 0 for bad",
    },
    "reject-share": {
        "type": float,
        "help": "the share of the corpus to reject (default: what fits the labels best)",
    },
    "ranker": {
        "required": True,
        "help": "the file ranker.json that learn-quality wrote",
    },
    "benchmark": {"required": True, "help": "a table of item_id and text"},
    "error-percent": {
        "type": int,
        "default": decontamination.ERROR_PERCENT,
        "help": "words that may differ, in 100",
    },
    "percent": {
        "type": int,
        "default": DEFAULT_SIMILARITY.percent,
        "help": "shingles that linked texts share, in 100",
    },
    "tokenizer": {
        "help": "a file of the tokenizers library (default: $TOKENIZER_DIR/byte_bpe_50k.json)"
    },
    "end-id": {
        "type": int,
        "required": True,
        "help": "the token that ends each document and pads sequences",
    },
    "length": {"type": int, "default": SEQUENCE_TOKENS, "help": "tokens per sequence"},
    "limits": {
        "type": int,
        "nargs": "+",
        "default": [SEQUENCE_TOKENS],
        "help": "context lengths to report on",
    },
    "quantiles": {
        "type": float,
        "nargs": "+",
        "default": [0.5, 0.9, 0.99],
        "help": "shares of documents to report on",
    },
}

_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="dewline.llm", description="Preparing text for language models on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in ("input", "output", *options):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    spark = configure(
        SparkSession.builder.appName("dewline.llm")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    if Folder(spark, args.output).contains(args.input):
        parser.error("the input must lie outside the output folder")
    args.run(spark.read.parquet(args.input), args)


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _write_table(args: Namespace, name: str, df: DataFrame) -> DataFrame:
    return store(df, f"{args.output}/{name}")


def _load_vocabulary(args: Namespace) -> Vocabulary:
    return Vocabulary(args.tokenizer) if args.tokenizer else Vocabulary()


@_register_command("remove-repeats")
def _remove_repeats(documents: DataFrame, args: Namespace) -> None:
    """Remove passages duplicated from an earlier document. Writes remainders."""
    _write_table(args, "remainders", remove_repeats(documents))


@_register_command("near-dedup", "percent")
def _near_dedup(documents: DataFrame, args: Namespace) -> None:
    """Keep one document per cluster of near-duplicates. Writes documents."""
    _write_table(
        args,
        "documents",
        drop_near_duplicates(documents, SimilarityConfig(args.percent)),
    )


@_register_command("rules")
def _evaluate_rules(documents: DataFrame, args: Namespace) -> None:
    """Evaluate the quality rules on each document and report each rule's impact. Writes ledger and ablations."""
    rule_results = _write_table(
        args,
        "ledger",
        quality_rules.apply_policy(quality_rules.evaluate_rules(documents)),
    )
    _write_table(args, "ablations", quality_rules.compute_rule_ablations(rule_results))


@_register_command("learn-quality", "labels", "reject-share")
def _train_quality_ranker(documents: DataFrame, args: Namespace) -> None:
    """Train a quality ranker on labels and score every document. Writes ranker.json and scores."""
    spark = documents.sparkSession
    ranker, scores = quality_ranker.classify_quality(
        documents, spark.read.parquet(args.labels), args.reject_share
    )
    _write_table(args, "scores", scores)
    ranker_file = Folder(spark, f"{args.output}/ranker.json")
    ranker_file.set_aside()
    ranker_file.write_text(json.dumps(asdict(ranker)))


@_register_command("keep-good", "ranker")
def _filter_by_quality(documents: DataFrame, args: Namespace) -> None:
    """Filter documents with a saved quality ranker. Writes documents."""
    ranker = quality_ranker.Ranker(
        **json.loads(Folder(documents.sparkSession, args.ranker).read_text())
    )
    _write_table(args, "documents", quality_ranker.filter_by_quality(documents, ranker))


@_register_command("decontaminate", "benchmark", "error-percent")
def _decontaminate(documents: DataFrame, args: Namespace) -> None:
    """Drop documents that contain a benchmark item. Writes documents."""
    benchmark = documents.sparkSession.read.parquet(args.benchmark)
    _write_table(
        args,
        "documents",
        decontamination.drop_contaminated(documents, benchmark, args.error_percent),
    )


@_register_command("redact")
def _redact(documents: DataFrame, args: Namespace) -> None:
    """Replace secrets with a placeholder. Writes documents."""
    _write_table(
        args,
        "documents",
        secret_scan.redact_secrets(documents, secret_scan.calibrate_scanner(documents)),
    )


@_register_command("chat")
def _format_chat(conversations: DataFrame, args: Namespace) -> None:
    """Format rows of conv_id, turn, role and text, and validate turn order. Writes segments and verdicts."""
    segments = _write_table(
        args, "segments", chat_format.format_segments(conversations)
    )
    _write_table(args, "verdicts", chat_format.check_turn_order(segments))


@_register_command("count", "tokenizer", "limits", "quantiles")
def _count(documents: DataFrame, args: Namespace) -> None:
    """Count tokens. Writes histogram, truncation and quantiles."""
    histogram = _write_table(
        args,
        "histogram",
        token_counts.length_histogram(documents, _load_vocabulary(args)),
    )
    _write_table(
        args, "truncation", token_counts.truncation_stats(histogram, args.limits)
    )
    _write_table(
        args, "quantiles", token_counts.length_quantiles(histogram, args.quantiles)
    )


@_register_command("encode", "tokenizer", "end-id")
def _encode(documents: DataFrame, args: Namespace) -> None:
    """Write token IDs and their index to the store directory, which must not already exist."""
    write_token_store(
        documents, f"{args.output}/store", _load_vocabulary(args), args.end_id
    )


@_register_command("pack", "tokenizer", "end-id", "length")
def _pack(documents: DataFrame, args: Namespace) -> None:
    """Pack documents into training sequences. Writes pieces and sequences."""
    pieces = _write_table(
        args,
        "pieces",
        packing.pack_documents(
            documents, _load_vocabulary(args), args.length, args.end_id
        ),
    )
    _write_table(
        args, "sequences", packing.assemble_sequences(pieces, args.length, args.end_id)
    )
