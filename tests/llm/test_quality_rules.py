"""Tests for quality rule evaluation, filtering policies and rule ablations."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from dewline.llm.definitions import QUALITY_RULES_SQL
from dewline.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    Policy,
    Rule,
    apply_policy,
    compute_rule_ablations,
    evaluate_rules,
)
from dewline.llm.queries import quality_rules
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_documents,
    get_physical_plan,
    make_prose,
    run_duckdb_query,
)
from tests.support import assert_same_rows, to_tuples

# Synthetic texts, each paired with the bitmask of the rules it fails.
QUALITY_RULE_CASES = [
    (make_prose(1, 10), 0),
    (make_prose(1, 9), 1),
    (f"{make_prose(2, 5)} {make_prose(3, 40)} {make_prose(2, 5)}", 0),
    (f"{make_prose(2, 5)} {make_prose(3, 39)} {make_prose(2, 5)}", 2),
    (f"{make_prose(4, 20)}##", 0),
    (f"{make_prose(4, 20)}###", 4),
    (f"menu\n{make_prose(5, 20)}\nmenu", 8),
    (" ".join("abcdefghijk"), 16),
    (" ".join(map(str, range(1000, 1020))), 32),
    (make_prose(6, 20).upper(), 64),
    (f"{make_prose(6, 20).upper()}###", 68),
    (None, 1),
]


def reference_quality_metrics(text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "é|\t", "\r\n", "\xa0"], k=size))
        for size in range(150)
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate([*random_texts, "x " * 5, "x " * 6, "echo " * 20_000], start=100),
    ]
    rule_results_df = evaluate_rules(create_corpus_df(spark, rows))
    metrics_df = rule_results_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        metrics_df,
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )


def test_policies_and_ablations_need_only_stored_rule_results(spark, tmp_path):
    evaluate_rules(
        create_corpus_df(spark, enumerate(text for text, _ in QUALITY_RULE_CASES))
    ).write.parquet(path := f"{tmp_path}/ledger")
    rule_results_df = spark.read.parquet(path)
    failure_masks = [mask for _, mask in QUALITY_RULE_CASES]
    assert_same_rows(
        rule_results_df.select("doc_id", "failures"), enumerate(failure_masks)
    )

    base_policy_df = apply_policy(rule_results_df, BASE_POLICY).select(
        "doc_id", "policy", "kept"
    )
    assert_same_rows(
        base_policy_df,
        [
            (doc_id, "v1", mask not in (1, 2))
            for doc_id, mask in enumerate(failure_masks)
        ],
    )
    ablations_df = compute_rule_ablations(
        rule_results_df, [Policy("trial", (RULES[0], RULES[2], RULES[6]))]
    )
    assert to_tuples(ablations_df) == [
        ("trial", "too_few_words", 7, 2, 2, 9),
        ("trial", "many_symbols", 7, 2, 1, 20),
        ("trial", "mostly_capitals", 7, 2, 1, 20),
    ]


def test_empty_table_has_no_rule_results_and_zero_ablation_counts(spark):
    rule_results_df = evaluate_rules(create_corpus_df(spark, []))
    assert rule_results_df.isEmpty()
    assert {row[2:] for row in to_tuples(compute_rule_ablations(rule_results_df))} == {
        (0, 0, 0, 0)
    }


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        evaluate_rules(
            create_corpus_df(spark, []),
            [*RULES, Rule(0, "too_long", "n_words > 100000")],
        )


def test_rules_run_in_single_pass_without_python_udfs_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        apply_policy(
            evaluate_rules(spark.read.parquet(f"{sample_dir}/documents.parquet"))
        ).where("kept")
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("split(") == 1


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        quality_rules(spark, sample_dir),
        run_duckdb_query(QUALITY_RULES_SQL, sample_dir),
    )
