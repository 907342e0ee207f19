"""Detect and redact secrets using regexes and randomness tests.

Three regexes match secrets with a recognizable format. In addition, every long token in a known encoding is flagged
unless ``randomness_p_value`` shows that it is non-random. The significance threshold is calibrated on the whole corpus
with the Benjamini-Hochberg procedure, separately for each encoding and length band, because long tokens give much
stronger evidence than short ones. The expected fraction of random tokens among those left unflagged is therefore at
most ``false_discovery_rate``, subject to the accuracy of the tests' approximate p-values.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, inline, xxhash64

from dewline.llm.corpus import map_text
from dewline.llm.randomness import infer_encoding, randomness_p_value

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
FALSE_DISCOVERY_RATE = 0.01

# Patterns for credential assignments, AWS access key IDs, long hex strings, and candidates for the randomness tests.
_NAME = "password|passwd|secret|token|api_?key"
_ASSIGN = re.compile(
    rf"""({_NAME})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("[0-9a-f]{32,}")
_TOKEN = re.compile("[A-Za-z0-9+/_-]{20,}")
_TOKEN_PART = re.compile("[A-Za-z0-9]{20,}")
_PREFILTER_PATTERN = f"(?i:{_NAME})|AKIA|{_TOKEN.pattern}"
_MIN_VALUE_LENGTH = 8

# P-values are quantized into log-scale levels: level n means p <= 2 ** (-n / _LEVELS_PER_HALVING).
_LEVELS_PER_HALVING = 4
_MIN_P_VALUE = 2.0**-64

Stratum = tuple[str, int]


class Span(NamedTuple):
    """The location of a secret as code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class _TokenTestResult(NamedTuple):
    start: int
    token: str
    stratum: Stratum
    level: int


@dataclass(frozen=True)
class SecretScanner:
    """A scanner that holds, per encoding and length band, the minimum p-value level at which a token is non-random."""

    patterned_from: Mapping[Stratum, int]

    def spans(self, text: str) -> list[Span]:
        """Return secret spans sorted by start offset, then in ``KINDS`` order. Spans of different kinds may overlap."""
        findings = [
            Span("assign", *match.span())
            for match in _ASSIGN.finditer(text)
            if len(match[2]) >= _MIN_VALUE_LENGTH
        ]
        findings += [Span("access", *match.span()) for match in _ACCESS.finditer(text)]
        findings += [Span("hex", *match.span()) for match in _HEX.finditer(text)]
        last_end = 0
        for start, token, stratum, level in _test_tokens(text):
            if start >= last_end and level < self.patterned_from.get(stratum, math.inf):
                last_end = start + len(token)
                findings.append(Span("random", start, last_end))
        return sorted(findings, key=lambda span: span.start)

    def redact(self, text: str, placeholder: str) -> str:
        parts, last_end = [], 0
        for _, start, end in self.spans(text):
            if start >= last_end:
                parts += [text[last_end:start], placeholder]
            last_end = max(last_end, end)
        return "".join(parts) + text[last_end:]


def calibrate_scanner(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> SecretScanner:
    """Calibrate thresholds on the corpus's distinct tokens. Only a bounded histogram is collected to the driver."""

    def score_tokens(text: str) -> list[tuple]:
        return [
            (*stratum, level, token) for _, token, stratum, level in _test_tokens(text)
        ]

    return_type = (
        "array<struct<encoding: string, band: int, level: int, token: string>>"
    )
    scored_tokens = documents.select(
        inline(
            map_text(
                documents.sparkSession, _with_prefilter(score_tokens, []), return_type
            )
        )
    )
    distinct_tokens = scored_tokens.withColumn("token", xxhash64("token")).distinct()
    histograms = defaultdict(dict)
    for encoding, band, level, count in (
        distinct_tokens.groupBy("encoding", "band", "level").count().collect()
    ):
        histograms[encoding, band][level] = count
    return SecretScanner(
        {
            stratum: benjamini_hochberg_level(counts, false_discovery_rate)
            for stratum, counts in histograms.items()
        }
    )


def benjamini_hochberg_level(
    counts: Mapping[int, int], false_discovery_rate: float
) -> int:
    """Return the lowest level whose p-value is at most ``false_discovery_rate`` times its tail fraction.

    The tail fraction is the share of tokens at or above that level, counting at least one token.
    """
    total = tail_count = sum(counts.values())
    level = 0
    while (
        2 ** (-level / _LEVELS_PER_HALVING)
        > false_discovery_rate * max(tail_count, 1) / total
    ):
        tail_count -= counts.get(level, 0)
        level += 1
    return level


def find_secrets(documents: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` for every row, including rows with null or duplicate IDs.

    An ``assign`` span runs from the name to the end of a value of at least 8 characters. Null or empty text has no
    spans. Texts of any length are scanned in full, other columns are ignored, and empty input returns no rows.
    """
    return_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    spans = map_text(
        documents.sparkSession, _with_prefilter(scanner.spans, []), return_type
    )
    return documents.select("doc_id", spans.alias("spans"))


def redact_secrets(
    documents: DataFrame, scanner: SecretScanner, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace secrets in ``text`` with a placeholder, merging overlapping spans. Preserves all rows and null text."""
    redact = _with_prefilter(lambda text: scanner.redact(text, placeholder), None)
    return documents.withColumn(
        "text", coalesce(map_text(documents.sparkSession, redact, "string"), "text")
    )


def _with_prefilter(
    scan_fn: Callable[[str], Any], default: Any
) -> Callable[[pa.Array], list]:
    """Wrap ``scan_fn`` to run only on texts that match a fast regex prefilter, returning ``default`` for the rest."""

    def scan_chunk(texts: pa.Array) -> list:
        results = [default] * len(texts)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).tolist():
            results[row] = scan_fn(texts[row].as_py())
        return results

    return scan_chunk


def _test_tokens(text: str) -> Iterator[_TokenTestResult]:
    """Test each token for randomness, then its long alphanumeric parts, as a key may follow a prefix or end a path."""
    for token_match in _TOKEN.finditer(text):
        parts = [
            part
            for part in _TOKEN_PART.finditer(text, *token_match.span())
            if part.span() != token_match.span()
        ]
        for match in (token_match, *parts):
            if encoding := infer_encoding(match[0]):
                level = int(
                    -_LEVELS_PER_HALVING
                    * math.log2(
                        max(randomness_p_value(match[0], encoding), _MIN_P_VALUE)
                    )
                )
                yield _TokenTestResult(
                    match.start(),
                    match[0],
                    (encoding, int(2 * math.log2(len(match[0])))),
                    level,
                )
