"""Tests for co-training, evaluated on held-out documents. The low-quality documents are synthetic."""

from collections import Counter

import numpy as np
import pytest

from sluicebox.llm.cotraining import CoTrainingConfig, score_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    generate_text,
)


def page(number):
    words = generate_text(number, 40 + number % 200).split()
    low_quality_texts = {
        0: " | ".join(words),
        1: "!! ".join(words).upper(),
        2: " ".join(sorted(words[:4] * 30)),
    }
    return low_quality_texts.get(number % 11, " ".join(words)), int(
        number % 11 not in low_quality_texts
    )


TEXTS, CLASSES = zip(*map(page, range(900)))


def test_learns_from_few_labels_and_many_unlabelled_documents(spark):
    rows = [*enumerate(TEXTS), *EDGE_CASE_ROWS]
    docs = make_documents_df(spark, rows)
    labels = make_labels_df(
        spark, [*enumerate(CLASSES[:120]), (5, None), (None, 0), (6, 1)]
    )
    result = score_quality(docs, labels, CoTrainingConfig(picks_per_class=20)).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        0 <= score <= 1
        for row in result
        for score in (row.score, row.content_score, row.metadata_score)
    )

    result_by_id = {row.doc_id: row for row in result}
    for score_column, min_accuracy in (
        ("score", 0.99),
        ("content_score", 0.95),
        ("metadata_score", 0.8),
    ):
        assert (
            np.mean(
                [
                    (result_by_id[doc_id][score_column] >= 0.5) == CLASSES[doc_id]
                    for doc_id in range(120, 900)
                ]
            )
            >= min_accuracy
        )
    assert np.mean([row.score for row in result]) == pytest.approx(
        np.mean(CLASSES), abs=0.05
    )

    pseudo_labelled_ids = {row.doc_id for row in result if row.pseudo_labelled}
    assert 2 * 2 * 20 < len(
        pseudo_labelled_ids
    ) <= 3 * 2 * 2 * 20 and not pseudo_labelled_ids & set(range(120))
    baseline_by_id = {
        row.doc_id: row
        for row in score_quality(docs, labels, CoTrainingConfig(exchanges=0)).collect()
    }
    assert baseline_by_id[500].metadata_score != result_by_id[500].metadata_score
    assert baseline_by_id[500].content_score != result_by_id[500].content_score


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([(9004, 1), (9006, 1)], 3 / 4)]
)
def test_falls_back_to_class_prior_when_a_class_is_missing(spark, labels, score):
    result = score_quality(
        make_documents_df(spark, EDGE_CASE_ROWS),
        make_labels_df(spark, labels),
        CoTrainingConfig(exchanges=1),
    )
    assert [row.score for row in result.collect()] == pytest.approx(
        [score] * len(EDGE_CASE_ROWS)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        score_quality(
            make_documents_df(spark, []),
            make_labels_df(spark, [(1, 1)]),
            CoTrainingConfig(exchanges=1),
        ).count()
        == 0
    )
