"""Document quality classifier based on a Bradley-Terry ranking model.

The probability that one text is preferred to another is the logistic function of the difference of their *merits*
(raw scores), which are linear in features of the full text. Weights are fitted on a bounded sample of preference pairs.
Merits have no natural zero, so the classification threshold is a quantile of the merits across the whole corpus.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, exp, floor, xxhash64

from dewline.llm.arrays import RaggedArray, as_ragged_bytes
from dewline.llm.corpus import select_id_and_text, map_text
from dewline.llm.words import hash_shingles, hash_whitespace_tokens
from dewline.session import get_shuffle_partitions
from dewline.sources.storage import materialize

# Maximum number of preference pairs used for training. At most twice as many feature rows are collected to the driver.
MAX_PAIRS = 10_000

# Character classes to count. Each punctuation mark has its own class, and all unlisted characters share one.
_BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
]
_CLASS_NUMBERS = {
    ord(char): class_id
    for class_id, chars in enumerate(_BYTE_CLASSES, 1)
    for char in chars
}
# UTF-8 lead bytes of accented letters and non-Latin scripts all count as lowercase letters.
_CLASS_NUMBERS |= dict.fromkeys(
    [*range(0xC3, 0xE2), *range(0xE3, 0xEE)], _CLASS_NUMBERS[ord("a")]
)
_CLASS_OF_BYTE = np.array(
    [_CLASS_NUMBERS.get(byte, 0) for byte in range(256)], np.uint8
)
# For scripts written without spaces, insert a space every five characters and convert periods and commas to ASCII.
_SPACING_REPLACEMENTS = {
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}ー]{5}": r"\0 ",
    " ?。": ". ",
    " ?[、，]": ", ",
}
_WORD_BUCKETS = 128
# Word choice reflects language and topic more than quality, so scale these features down to regularize them more.
_WORD_SCALE = 0.25
_L2_PENALTY = 0.05
_BINS_PER_UNIT = 256


@dataclass(frozen=True)
class Ranker:
    """Feature weights and the minimum accepted merit. ``reject_share`` is the fraction of the corpus below it."""

    weights: tuple[float, ...]
    threshold: float = 0.0
    reject_share: float = 0.0

    def merit(self, spark: SparkSession) -> Column:
        """Compute the merit (raw linear score) of each row's ``text``."""
        weights = np.array(self.weights)
        return map_text(
            spark,
            lambda texts: (extract_text_features(texts) * weights).sum(axis=1),
            "double",
        )

    def score(self, merit: Column) -> Column:
        """Return the probability of being preferred to a document exactly at the threshold."""
        return 1 / (1 + exp(self.threshold - merit))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: character class and hashed word frequencies, length, and repetition ratios.

    Prose has similar features in every script, so training on one script does not penalize the others.
    """
    texts = _normalize_spacing(texts)
    lead_bytes = _utf8_lead_bytes(as_ragged_bytes(texts))
    words = hash_whitespace_tokens(texts)
    n_words = words.sizes()
    shingles = hash_shingles(words, 5)
    repeats_previous = np.append(words.values == np.roll(words.values, 1), False)
    repeats_previous[words.offsets] = False

    def sqrt_frequencies(
        rows: RaggedArray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows.owners() * n_bins + bin_ids, minlength=len(rows) * n_bins
        ).reshape(-1, n_bins)
        return np.sqrt(counts / np.maximum(rows.sizes(), 1)[:, None])

    return np.column_stack(
        [
            sqrt_frequencies(
                lead_bytes, _CLASS_OF_BYTE[lead_bytes.values], len(_BYTE_CLASSES) + 1
            ),
            sqrt_frequencies(
                words, (words.values % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS
            )
            * _WORD_SCALE,
            np.log1p(n_words) / 20,
            np.log1p(lead_bytes.sizes() / np.maximum(n_words, 1)) / 4,
            (n_words - words.distinct().sizes()) / np.maximum(n_words, 1),
            (shingles.sizes() - shingles.distinct().sizes())
            / np.maximum(shingles.sizes(), 1),
            RaggedArray(repeats_previous, words.offsets).sums()
            / np.maximum(n_words - 1, 1),
        ]
    )


def _normalize_spacing(texts: pa.Array) -> pa.Array:
    data = as_ragged_bytes(texts).values
    if ((data == 0xE0) | (data >= 0xE2)).any():
        for pattern, replacement in _SPACING_REPLACEMENTS.items():
            texts = pc.replace_substring_regex(texts, pattern, replacement)
    return texts


def _utf8_lead_bytes(text: RaggedArray) -> RaggedArray:
    """Return the first UTF-8 byte of each character."""
    is_continuation = text.values >> 6 == 0b10
    return RaggedArray(
        text.values[~is_continuation],
        text.offsets - np.searchsorted(np.flatnonzero(is_continuation), text.offsets),
    )


def sample_preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample up to ``max_pairs`` pairs of ``better_id`` (``quality`` 1) and ``worse_id`` (``quality`` 0) by hash."""

    def sample_ids(quality: int) -> np.ndarray:
        ids = (
            _get_consistent_labels(labels)
            .filter(col("quality") == quality)
            .select("doc_id")
        )
        return (
            ids.orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_pairs)
            .toArrow()["doc_id"]
            .to_numpy()
        )

    pos_ids, neg_ids = sample_ids(1), sample_ids(0)
    indices = np.arange(min(max_pairs, len(pos_ids) * len(neg_ids)))
    # Cycle through both lists together, shifting one after each full cycle to avoid duplicate pairs.
    shift = indices // max(np.lcm(len(pos_ids), len(neg_ids)), 1)
    pairs = {
        "better_id": pos_ids.take(indices, mode="wrap"),
        "worse_id": neg_ids.take(indices + shift, mode="wrap"),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    documents: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker by minimising pairwise logistic loss on up to ``max_pairs`` (``better_id``, ``worse_id``) pairs.

    Pairs that reference a missing document are skipped; if none remain, all weights are 0. Duplicate ids resolve to
    the text that sorts last.
    """
    spark = documents.sparkSession
    id_cols = ["better_id", "worse_id"]
    pairs = (
        preferences.select(*id_cols)
        .dropna()
        .orderBy(xxhash64(*id_cols), *id_cols)
        .limit(max_pairs)
        .toArrow()
    )
    better_ids, worse_ids = (
        pairs[name].to_numpy().astype(np.int64) for name in id_cols
    )
    sampled_ids = spark.createDataFrame(
        pa.table({"doc_id": np.union1d(better_ids, worse_ids)})
    )
    sample = (
        select_id_and_text(documents).join(broadcast(sampled_ids), "doc_id").distinct()
    )
    texts = (
        sample.repartition(get_shuffle_partitions(spark), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    features = map_text(
        spark, lambda chunk: list(extract_text_features(chunk)), "array<double>"
    )
    feature_table = (
        texts.select("doc_id", features.alias("features")).toArrow().sort_by("doc_id")
    )

    doc_ids = feature_table["doc_id"].to_numpy()
    n_features = extract_text_features(pa.array([""])).shape[1]
    matrix = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    is_valid = np.isin(better_ids, doc_ids) & np.isin(worse_ids, doc_ids)
    feature_diffs = (
        matrix[np.searchsorted(doc_ids, better_ids[is_valid])]
        - matrix[np.searchsorted(doc_ids, worse_ids[is_valid])]
    )
    return Ranker(tuple(_minimise_pairwise_loss(feature_diffs).tolist()))


def _minimise_pairwise_loss(feature_diffs: np.ndarray) -> np.ndarray:
    """Minimise the strictly convex pairwise loss using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(feature_diffs @ weights)).sum()
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(feature_diffs.shape[1])
    while True:
        error_prob = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        neg_gradient = error_prob @ feature_diffs - _L2_PENALTY * weights
        scaled_diffs = feature_diffs * np.sqrt(error_prob * (1 - error_prob))[:, None]
        step = np.linalg.solve(
            scaled_diffs.T @ scaled_diffs + _L2_PENALTY * np.eye(len(weights)),
            neg_gradient,
        )
        if neg_gradient @ step < 1e-6:
            return weights
        while loss(weights + step) > loss(weights) - neg_gradient @ step / 4:
            step /= 2
        weights = weights + step


def set_threshold(
    ranker: Ranker,
    merits: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
) -> Ranker:
    """Set the threshold to the ``reject_share`` quantile of ``merits``, or to the quantile that best fits the labels.

    Quantiles come from an exact histogram whose bin count is bounded by the weights. Ties are never split, so fewer
    documents may be rejected than requested. If several thresholds fit equally well, the one closest to the midpoint
    of their range is used.
    """
    quality = col("quality")
    bin_col = floor(col("merit") * _BINS_PER_UNIT).alias("place")
    counts = (
        count("*").alias("docs"),
        count_if(quality == 1).alias("good"),
        count_if(quality == 0).alias("bad"),
    )
    histogram = (
        merits.join(_get_consistent_labels(labels), "doc_id", "left")
        .groupBy(bin_col)
        .agg(*counts)
        .toArrow()
        .sort_by("place")
    )
    if not len(histogram):
        return ranker
    bins = histogram["place"].to_numpy()
    cum_docs, cum_pos, cum_neg = (
        np.append(0, histogram[name].to_numpy().cumsum())
        for name in ("docs", "good", "bad")
    )
    # Candidate threshold i lies above the first i bins, at the midpoint of the gap to the next bin.
    thresholds = (np.append(bins[0], bins + 1) + np.append(bins, bins[-1] + 1)) / (
        2 * _BINS_PER_UNIT
    )
    if reject_share is not None:
        index = np.searchsorted(cum_docs / cum_docs[-1], reject_share, "right") - 1
    elif cum_neg[-1] == 0:
        index = 0
    else:
        errors = cum_pos + cum_neg[-1] - cum_neg
        best_indices = np.flatnonzero(errors == errors.min())
        index = best_indices[
            np.abs(
                thresholds[best_indices] - thresholds[best_indices[[0, -1]]].mean()
            ).argmin()
        ]
    return replace(
        ranker,
        threshold=float(thresholds[index]),
        reject_share=float(cum_docs[index] / cum_docs[-1]),
    )


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> tuple[Ranker, DataFrame]:
    """Fit a ranker on ``labels`` and return it with each row's ``doc_id``, ``score`` and ``predicted`` class.

    ``predicted`` is 1 for scores of at least 0.5. Scores depend only on the full text, so identical texts tie; a null
    text is treated as empty. Ids may be null or duplicated, and empty input returns no rows. Labels that are null,
    conflict or reference a missing document are ignored; if none remain, every document scores 0.5.
    """
    labels = materialize(
        _get_consistent_labels(labels).join(
            documents.select("doc_id"), "doc_id", "left_semi"
        )
    )
    ranker = fit_ranker(
        documents, sample_preference_pairs(labels, max_pairs), max_pairs
    )
    merits = materialize(
        documents.select("doc_id", ranker.merit(documents.sparkSession).alias("merit"))
    )
    ranker = set_threshold(ranker, merits, labels, reject_share)
    score = ranker.score(col("merit"))
    return ranker, merits.select(
        "doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def filter_by_quality(documents: DataFrame, ranker: Ranker) -> DataFrame:
    """Return the rows that score at least 0.5. Does not require a shuffle."""
    return documents.filter(ranker.score(ranker.merit(documents.sparkSession)) >= 0.5)


def _get_consistent_labels(labels: DataFrame) -> DataFrame:
    non_null = labels.select(
        col("doc_id").cast("bigint").alias("doc_id"), "quality"
    ).dropna()
    per_document = non_null.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("highest")
    )
    return per_document.filter(col("quality") == col("highest")).drop("highest")
