"""Tests for the toxicity classifier on held-out texts. The "insults" are harmless words made up for these tests."""

import random
from collections import Counter

import numpy as np
import pytest

from sluicebox.llm.text_cnn import TextCNNConfig, TextCNN
from sluicebox.llm.toxicity import (
    tune_language_thresholds,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    make_labels_df,
    generate_text,
)

INSULTS = ("grumbler", "Turnip", "wétsock", "dullard")


def labelled_text(number):
    rng = random.Random(number)
    words = generate_text(number, 20 + number % 150).split()
    is_toxic = rng.random() < 0.2
    for _ in range(2 * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words), int(is_toxic)


def test_scores_held_out_texts_long_texts_and_edge_cases(spark):
    texts, labels = zip(*map(labelled_text, range(900)))
    rows = [
        *enumerate(texts),
        (1000, f"{generate_text('calm', 40_000)} GRUMBLER, turnip!"),
        *EDGE_CASE_ROWS,
    ]
    labels_df = make_labels_df(
        spark,
        [
            *enumerate(labels[:600]),
            (0, None),
            (None, 1),
            (9001, 0),
            (9008, 0),
            (9008, 0),
        ],
    )
    docs_df = make_documents_df(spark, rows)
    result = score_toxicity(
        docs_df, train_toxicity(docs_df, labels_df, per_class=300), labels_df
    ).collect()

    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        0 <= row.score <= 1 and row.toxic == (row.score >= row.threshold)
        for row in result
    )
    scores = {row.doc_id: row.score for row in result}
    assert np.mean([(scores[i] >= 0.5) == labels[i] for i in range(600, 900)]) >= 0.98
    assert scores[1000] > 0.5 > scores[9001] == scores[9002]


def test_wider_filters_learn_word_order():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 600)
    texts = [
        np.insert(rng.integers(10, 40, 12), 6, (1, 2) if label else (2, 1))
        for label in labels
    ]
    texts, model = [np.column_stack([text, text + 100]) for text in texts], TextCNN()
    model.fit(texts[:500], labels[:500])
    assert np.mean((model.probabilities(texts[500:]) >= 0.5) == labels[500:]) >= 0.95


def test_learns_predictive_words_despite_rare_word_noise():
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 1000)
    predictive_words = np.where(
        labels == 1, rng.integers(1, 40, 1000), rng.integers(40, 80, 1000)
    )
    texts = [
        np.append(rng.integers(100, 60_000, 80), word)[:, None]
        for word in predictive_words
    ]
    model = TextCNN()
    model.fit(texts[:600], labels[:600])
    assert np.mean((model.probabilities(texts[600:]) >= 0.5) == labels[600:]) >= 0.9


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 30, (9, 2)) for _ in range(6)]
    labels = np.array([0, 1] * 3)
    model = TextCNN(TextCNNConfig(dimensions=3, filters_per_width=2))
    model.embeddings[:30], model.output[:] = rng.normal(size=(30, 3)), rng.normal(
        size=6
    )
    windows, word_grads, (filter_grads, output_grads, _) = model.gradients(
        texts, labels
    )

    def estimate_gradient(weights, index, step=1e-3):
        losses = []
        for delta in (step, -2 * step, step):
            weights[index] += delta
            losses.append(
                -np.log(np.abs(1 - labels - model.probabilities(texts))).mean()
            )
        return pytest.approx((losses[0] - losses[1]) / (2 * step), abs=1e-3)

    slot = windows.min()
    assert (
        (windows == slot).sum(axis=-1) * word_grads[..., 1]
    ).sum() == estimate_gradient(model.embeddings, (slot, 1))
    assert filter_grads[5, 2, 1] == estimate_gradient(model.filters, (5, 2, 1))
    assert output_grads[3] == estimate_gradient(model.output, 3)


def test_per_language_thresholds_separate_classes(spark):
    scores_by_lang = {"en": (0.1, 0.9), "fr": (0.105, 0.305), None: (0.705, 0.95)}
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
    ] * 10 + [("de", 0.2, 1)]
    thresholds_df = tune_language_thresholds(
        spark.createDataFrame(rows, "lang string, score double, label int")
    )
    assert dict(thresholds_df.collect()) == {"en": 0.5, "fr": 0.3, None: 0.71}


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:4]])
def test_no_documents_are_flagged_without_labels(spark, rows):
    docs_df = make_documents_df(spark, rows)
    labels_df = make_labels_df(spark, [])
    result_df = score_toxicity(docs_df, train_toxicity(docs_df, labels_df), labels_df)
    assert collect_multiset(result_df, "toxic") == Counter([(False,)] * len(rows))
