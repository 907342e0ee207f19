"""Small corpora and helpers for testing the text operators. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from dewline.llm.corpus import TABLES
from dewline.llm.tokens import Vocabulary
from tests.support import create_df, write_file

Document = tuple[int | None, str | None]

# Column names the operators use internally, to check that input columns with the same names cause no conflicts.
CONFLICTING_COLUMN_NAMES = (
    "at block cell cells failures group ids kept label length member merit name original part place row score seats "
    "sketch spans start state text_hash turn_index body words a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "Ünï  cödé \n 漢字かな 😀 \x00 \x85 it's  two\n\n lines \n",
    "ends in spaces   ",
    "<|endoftext|> spelled <|endoftext|>out",
]


def make_prose(seed: int, num_words: int) -> str:
    """Generate a pseudorandom word sequence that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Build documents with null IDs and texts, empty and very long texts, ties, a duplicate row and a duplicate ID."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_prose(1, 40),
                make_prose(1, 40),
                make_prose(2, 30_000),
            ],
            start=-2,
        )
    )
    return [
        *rows,
        rows[-2],
        (50, make_prose(3, 20)),
        (50, make_prose(4, 25)),
        (None, make_prose(1, 40)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def create_corpus_df(
    spark: SparkSession, documents: Iterable[Document], partitions: int = 3
) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, documents, "doc_id bigint, text string").repartition(
            partitions
        )
    )


def write_tables(output_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write all corpus tables, leaving unspecified ones empty. Documents are given as (doc_id, text) pairs."""
    documents = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in tables.pop("documents", [])
    ]
    for name, schema in TABLES.items():
        write_file(
            output_dir / f"{name}.parquet",
            {**tables, "documents": documents}.get(name, []),
            schema,
        )
    return str(output_dir)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def run_duckdb_query(query: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).fetchall()


def reference_token_ids(
    texts: Iterable[str | None], end_id: int | None = None
) -> list[list[int]]:
    """Return the expected token IDs by running the tokenizer directly on each full text."""
    encodings = Tokenizer.from_file(Vocabulary().path).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [encoding.ids + [end_id] * (end_id is not None) for encoding in encodings]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
