"""Heuristic quality rules that produce per-document metrics and a failure bitmask, using only Spark built-ins.

The text is scanned once to build the metrics table. A policy is a bitmask of rules, so applying another policy version
or running a rule ablation needs only bitwise operations on the stored table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from dewline.functions.columns import bind_once, record, sum_if, with_struct_fields
from dewline.llm.corpus import select_id_and_text

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 5


class Rule(NamedTuple):
    """A SQL failure condition on a document's metrics. Never change ``bit``: stored bitmasks depend on it."""

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "too_few_words", "n_words < 10"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "duplicate_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(5, "few_letters", "100 * n_letters < 50 * word_chars"),
    Rule(6, "mostly_capitals", "100 * n_capitals > 60 * n_letters"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is kept if it passes all of them."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return _rule_bitmask(self.rules)

    def keeps(self) -> Column:
        return col("failures").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("v1", RULES[:2])
CURRENT_POLICY = Policy("v2", RULES[:7])


def evaluate_rules(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, its quality metrics, and a ``failures`` bitmask of the rules it fails.

    Words are delimited by ASCII whitespace. ``n_words`` counts them and ``word_chars`` counts their code points, of
    which ``n_letters`` are letters or combining marks, ``n_capitals`` are uppercase and ``n_symbols`` are in
    ``#*$%&|<>``. ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a 5-gram that occurs more than once.

    All metrics are 0 for null or empty text, long texts are not truncated, and a value exactly at a threshold passes.
    IDs may be null or duplicated, other columns are ignored, and empty input returns no rows.
    """
    _rule_bitmask(rules)
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = record(
        words=regexp_extract_all(text, lit(f"{_WORD_CHARACTER}+"), 0),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)),
    )
    word_chars = length(array_join(words, ""))
    metrics = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": size(lines),
        "n_letters": word_chars
        - regexp_count(text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    metrics_struct = record(
        **{name: value.cast("bigint") for name, value in metrics.items()}
    )
    metrics_df = with_struct_fields(
        with_struct_fields(select_id_and_text(documents), tokenized), metrics_struct
    ).select("doc_id", *metrics)
    failure_bits = [
        when(expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules
    ]
    return metrics_df.withColumn("failures", sum(failure_bits, lit(0).cast("bigint")))


def apply_policy(rule_results: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``policy`` version and a ``kept`` flag that is true for documents that pass the policy."""
    return rule_results.withColumns(
        {"policy": lit(policy.version), "kept": policy.keeps()}
    )


def compute_rule_ablations(
    rule_results: DataFrame, policies: Sequence[Policy] = (BASE_POLICY, CURRENT_POLICY)
) -> DataFrame:
    """For each policy and rule, count failing documents and the documents and words regained by dropping the rule."""
    counts_by_bitmask = rule_results.groupBy("failures").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def build_ablation(policy: Policy, rule: Rule) -> Column:
        is_only_failure = col("failures").bitwiseAND(policy.mask) == 1 << rule.bit
        return record(
            policy=lit(policy.version),
            rule=lit(rule.name),
            kept_docs=sum_if(policy.keeps(), "docs"),
            failing_docs=sum_if(col("failures").bitwiseAND(1 << rule.bit) != 0, "docs"),
            regained_docs=sum_if(is_only_failure, "docs"),
            regained_words=sum_if(is_only_failure, "words"),
        )

    ablations = array(
        *[build_ablation(policy, rule) for policy in policies for rule in policy.rules]
    )
    return counts_by_bitmask.agg(ablations.alias("effects")).select(inline("effects"))


def _rule_bitmask(rules: Sequence[Rule]) -> int:
    bits = {rule.bit for rule in rules}
    if len(bits) < len(rules) or not bits <= set(range(63)):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    return sum(1 << bit for bit in bits)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    """

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, index - 1)["window"],
                get(sorted_ngrams, index + 1)["window"],
            )

        def sum_coverage(starts: Column) -> Column:
            newly_covered = transform(
                starts,
                lambda start, index: least(
                    start - get(starts, index - 1), lit(_WINDOW_WORDS)
                ),
            )
            return aggregate(newly_covered, lit(0), lambda acc, x: acc + x)

        return bind_once(
            sort_array(F.filter(sorted_ngrams, is_duplicate)["at"]), sum_coverage
        )

    def count_repeated_words(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(ngrams, lambda ngram, index: record(window=ngram, at=index))
        )
        return when(
            size(array_distinct(ngrams)) < size(ngrams),
            bind_once(sorted_ngrams, count_covered_words),
        ).otherwise(0)

    starts = sequence(lit(1), size(words) - _WINDOW_WORDS + 1)
    ngrams = transform(
        starts, lambda start: array_join(F.slice(words, start, _WINDOW_WORDS), " ")
    )
    return when(
        size(words) > _WINDOW_WORDS, bind_once(ngrams, count_repeated_words)
    ).otherwise(0)
