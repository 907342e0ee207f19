"""Tests for secret scanning. All credentials are fake: generated from a seeded RNG or hard-coded as dummies."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dewline.llm.queries import secret_scan
from dewline.llm.randomness import (
    ALPHABETS,
    chi_squared_tail,
    infer_encoding,
    randomness_p_value,
    runs_test,
    serial_test,
    uniformity_test,
)
from dewline.llm.secret_scan import (
    SecretScanner,
    calibrate_scanner,
    find_secrets,
    redact_secrets,
    benjamini_hochberg_level,
)
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_documents,
    make_prose,
    read_rows,
)
from tests.support import assert_same_rows, to_tuples

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    "Token",
    "API_KEY",
    "toKen",
    "=",
    " : ",
    '"',
    "'",
    "AKIA",
    "DUMMY0",
    "0a" * 8,
    "x.y",
    " ",
    "😀",
]


def reference_secret_spans(text):
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def make_random_string(rng, encoding, length):
    return "".join(rng.choices(ALPHABETS[encoding], k=length))


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_patterns_find_all_matches_meeting_min_length(text):
    assert [
        span for span in SecretScanner({}).spans(text) if span.kind != "random"
    ] == reference_secret_spans(text)


@pytest.mark.parametrize(
    ("statistic", "degrees"), [(3.841, 1), (5.991, 2), (16.919, 9), (82.529, 63)]
)
def test_chi_squared_tail_matches_published_critical_values(statistic, degrees):
    assert chi_squared_tail(statistic, degrees) == pytest.approx(0.05, abs=1e-4)


@pytest.mark.parametrize("encoding", ["hex", "base32", "base62", "base64"])
@pytest.mark.parametrize("length", [20, 40, 200])
def test_random_token_rejection_rate_is_within_significance_level(encoding, length):
    rng = random.Random(length)
    assert (
        sum(
            randomness_p_value(make_random_string(rng, encoding, length), encoding)
            < 0.02
            for _ in range(1500)
        )
        <= 42
    )


def test_each_randomness_test_detects_pattern_missed_by_another():
    ascending = [*range(16)] * 3
    alternating = [symbol for low in range(8) for symbol in (low, 15 - low)] * 3
    assert uniformity_test(ascending, 16) > 0.9 and serial_test(ascending) < 1e-4
    assert uniformity_test(alternating, 16) > 0.9 and runs_test(alternating, 16) < 1e-4
    nonuniform = random.Random(0).choices([0, 15], k=48)
    assert (
        uniformity_test(nonuniform, 16) < 1e-4
        and min(runs_test(nonuniform, 16), serial_test(nonuniform)) > 0.01
    )


def test_infers_encoding_from_smallest_matching_alphabet():
    expected = {
        "0af": "hex",
        "2AZ": "base32",
        "0aZ": "base62",
        "0a/": "base64",
        "word": None,
        "123": None,
        "0a/_": None,
    }
    assert {token: infer_encoding(token) for token in expected} == expected


def test_p_value_cutoff_increases_with_fraction_of_nonrandom_tokens():
    cutoffs = [
        2
        ** (
            -benjamini_hochberg_level({0: 1000 - n_nonrandom, 200: n_nonrandom}, 0.01)
            / 4
        )
        for n_nonrandom in (0, 10, 900)
    ]
    assert all(
        limit / 2**0.25 < cutoff <= limit
        for cutoff, limit in zip(cutoffs, [0.00001, 0.0001, 0.009])
    )


def test_detects_unprefixed_keys_and_ignores_identifiers(spark):
    rng = random.Random(3)
    keys = [
        make_random_string(
            rng, rng.choice(["base62", "base64", "upper_hex"]), rng.choice([32, 40, 64])
        )
        for _ in range(300)
    ]
    identifiers = [f"ReadTheNextRecordFromBuffer{i}" for i in range(150)]
    identifiers += [f"reports/annual_summary_for_region_{i}" for i in range(150)]
    docs_df = create_corpus_df(
        spark,
        [(doc_id, f"é {token}.") for doc_id, token in enumerate(keys + identifiers)],
    )
    spans = dict(to_tuples(find_secrets(docs_df, calibrate_scanner(docs_df))))
    exact_matches = [
        spans[doc_id] == [{"kind": "random", "start": 2, "end": 2 + len(key)}]
        for doc_id, key in enumerate(keys)
    ]
    assert sum(exact_matches) >= 292
    assert not any(spans[doc_id] for doc_id in range(len(keys), len(spans)))


def test_redacts_overlapping_secrets_once_and_preserves_other_text(spark):
    key = make_random_string(random.Random(1), "hex", 40)
    long_text = make_prose(2, 30_000)
    rows = [
        (100, f'{long_text} 😀 token = "{key}" and AKIADUMMYDUMMY00'),
        (None, "passwd: short, PASSWD:dummy-value"),
    ]
    docs_df = create_corpus_df(spark, [*make_edge_case_documents(), *rows])
    redacted_df = redact_secrets(docs_df, calibrate_scanner(docs_df))
    expected = [
        (100, f'{long_text} 😀 [REDACTED]" and [REDACTED]'),
        (None, "passwd: short, [REDACTED]"),
    ]
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"), [*make_edge_case_documents(), *expected]
    )
    assert_same_rows(
        find_secrets(redacted_df, SecretScanner({})),
        [(doc_id, []) for doc_id, _ in make_edge_case_documents() + rows],
    )


def test_empty_table_has_no_secrets(spark):
    assert find_secrets(
        create_corpus_df(spark, []), calibrate_scanner(create_corpus_df(spark, []))
    ).isEmpty()


def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = []
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        spans = reference_secret_spans(text or "")
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(
                    ",".join("%s:%d:%d" % span for span in spans).encode()
                ).hexdigest(),
            )
        )
    assert_same_rows(secret_scan(spark, sample_dir).drop("spans"), expected)
