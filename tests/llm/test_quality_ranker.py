"""Tests for the quality ranker, evaluated by held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from dewline.llm.corpus import TABLES, read_corpus_table
from dewline.llm.quality_ranker import (
    classify_quality,
    fit_ranker,
    filter_by_quality,
    sample_preference_pairs,
    extract_text_features,
)
from dewline.llm.queries import quality_classifier
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_documents,
    make_prose,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows, create_df, to_tuples


def make_spam(seed):
    """Generate synthetic spam text."""
    return make_prose(seed, 40).replace(" ", "$$$ ")


def labels(spark, rows):
    return with_conflicting_columns(
        create_df(spark, [(*row, 0) for row in rows], TABLES["labels"])
    )


MIXED_QUALITY_DOCS = [
    (100 + i, make_spam(i) if i % 4 == 0 else make_prose(i, 40)) for i in range(200)
]
QUALITY_LABELS = [(100 + i, int(i % 4 > 0)) for i in range(40)]
# Synthetic prose in Russian, Greek, Chinese and Japanese.
NON_LATIN_TEXTS = [
    "Утром рыбаки вышли на озеро, когда над водой ещё стоял туман. Они долго гребли вдоль берега и бросили сети возле "
    "старой мельницы. К полудню поднялся ветер, поэтому лодки вернулись домой раньше обычного.",
    "Το πρωί οι ψαράδες βγήκαν στη λίμνη, ενώ η ομίχλη σκέπαζε ακόμη το νερό. Κωπηλάτησαν για ώρα κοντά στην όχθη και "
    "έριξαν τα δίχτυα δίπλα στον παλιό μύλο. Το μεσημέρι σηκώθηκε αέρας και οι βάρκες γύρισαν νωρίτερα.",
    "清晨湖面上还笼罩着薄雾，渔民们已经划着小船出发了。他们沿着岸边走了很久，最后在旧磨坊附近撒下渔网。"
    "到了中午忽然刮起大风，所以船队比平时更早回到村里。孩子们跑到码头帮忙，把今天捕到的鱼搬去集市。",
    "朝早く、湖にはまだ霧が残っていたが、漁師たちは小さな舟で出かけた。岸に沿って長いあいだ進み、"
    "古い水車小屋の近くで網を下ろした。昼ごろに強い風が吹き始めたので、いつもより早く村へ戻ることになった。",
]


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored = to_tuples(quality_classifier(spark, sample_dir))
    held_out_ids = {doc_id for doc_id, is_held_out, _, _ in scored if is_held_out}
    assert held_out_ids == {
        doc_id for doc_id, *_ in scored if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in scored
    )
    true_labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    for quality in (0, 1):
        predictions = [
            predicted
            for doc_id, is_held_out, _, predicted in scored
            if is_held_out and true_labels.get(doc_id) == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0

    flipped_labels = [
        (doc_id, quality ^ (doc_id in held_out_ids), 0)
        for doc_id, quality in true_labels.items()
    ]
    flipped_dir = write_tables(
        tmp_path,
        documents=read_rows(sample_dir, "documents", "doc_id", "text"),
        labels=flipped_labels,
    )
    assert_same_rows(quality_classifier(spark, flipped_dir), scored, tolerance=0)


def test_keeps_prose_and_drops_spam_in_scripts_unseen_in_training(spark, sample_dir):
    ranker, _ = classify_quality(
        *[
            read_corpus_table(spark, sample_dir, name)
            for name in ("documents", "labels")
        ]
    )
    spam = [" ".join([text[:12]] * 20) for text in NON_LATIN_TEXTS]
    filtered_df = filter_by_quality(
        create_corpus_df(spark, enumerate([*NON_LATIN_TEXTS, *spam])), ranker
    )
    assert_same_rows(filtered_df.select("text"), zip(NON_LATIN_TEXTS))


def test_fit_recovers_preference_log_odds(spark):
    preferences_df = create_df(
        spark,
        [(1, 2)] * 900 + [(2, 1)] * 100 + [(1, None), (1, 99)],
        "better_id long, worse_id long",
    )
    texts = [make_prose(1, 40), make_spam(2)]
    ranker = fit_ranker(
        create_corpus_df(spark, enumerate(texts, start=1)), preferences_df
    )
    prose_score, spam_score = extract_text_features(pa.array(texts)) @ ranker.weights
    assert prose_score - spam_score == pytest.approx(np.log(9), abs=0.01)


def test_edge_case_rows_and_labels_do_not_affect_other_predictions(spark):
    docs_df = create_corpus_df(
        spark,
        rows := [
            *MIXED_QUALITY_DOCS,
            *make_edge_case_documents(),
            MIXED_QUALITY_DOCS[0],
        ],
    )
    labels_df = labels(
        spark,
        [
            *QUALITY_LABELS,
            QUALITY_LABELS[0],
            (None, 1),
            (150, None),
            (151, 0),
            (151, 1),
            (9999, 0),
        ],
    )
    ranker, scores_df = classify_quality(docs_df, labels_df)
    assert all(
        0 <= score <= 1 for _, score, _ in to_tuples(scores_df)
    ) and scores_df.count() == len(rows)
    filtered_df = filter_by_quality(docs_df, ranker)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id"), scores_df.filter("predicted = 1").select("doc_id")
    )
    assert_same_rows(
        filtered_df.filter("doc_id >= 100").select("doc_id", "text"),
        [row for row in MIXED_QUALITY_DOCS if "$" not in row[1]],
    )


def test_reject_share_sets_fraction_of_documents_rejected(spark):
    ranker, scores_df = classify_quality(
        create_corpus_df(spark, MIXED_QUALITY_DOCS),
        labels(spark, QUALITY_LABELS),
        reject_share=0.6,
    )
    assert (
        110
        <= scores_df.filter("predicted = 0").count()
        == round(200 * ranker.reject_share)
        <= 120
    )


def test_preference_pairs_are_distinct_and_capped_at_max_pairs(spark):
    assert (
        len(set(to_tuples(sample_preference_pairs(labels(spark, QUALITY_LABELS)))))
        == 30 * 10
    )
    assert (
        len(
            set(
                to_tuples(
                    sample_preference_pairs(labels(spark, QUALITY_LABELS), max_pairs=7)
                )
            )
        )
        == 7
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "some text")]])
@pytest.mark.parametrize("marks", [[], [(2, 1)]])
def test_keeps_all_documents_when_no_preference_pairs_exist(spark, rows, marks):
    _, scores_df = classify_quality(create_corpus_df(spark, rows), labels(spark, marks))
    assert_same_rows(scores_df, [(doc_id, 0.5, 1) for doc_id, _ in rows])
