"""Tests for cross-entropy difference scoring against in-memory reference bigram models."""

import math
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from sluicebox.llm.lm_scoring import cross_entropy_difference, fit_models
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    generate_text,
)


def split_words(text):
    return (text or "").encode().lower().split()


class ReferenceModel:
    def __init__(self, rows, vocabulary):
        self.vocabulary = vocabulary
        self.pairs = Counter(
            bigram for _, text in rows for bigram in self.bigrams(text)
        )
        self.tokens, self.kept = Counter(), Counter()
        for (context, token), count in self.pairs.items():
            self.tokens[token] += count
            self.kept[context] += count - 1
        self.total = self.tokens.total() + len(vocabulary) + 2

    def bigrams(self, text):
        return pairwise(
            [
                "end",
                *(
                    word if word in self.vocabulary else "unknown"
                    for word in split_words(text)
                ),
                "end",
            ]
        )

    def probability(self, context, token):
        context_count = max(self.tokens[context], 1)
        backoff = (
            (1 - self.kept[context] / context_count)
            * (self.tokens[token] + 1)
            / self.total
        )
        return max(self.pairs[context, token] - 1, 0) / context_count + backoff


def build_reference_models(target, background):
    counts = Counter(
        word for _, text in target + background for word in split_words(text)
    )
    vocabulary = {word for word, count in counts.items() if count >= 2}
    return ReferenceModel(target, vocabulary), ReferenceModel(background, vocabulary)


TARGET = [
    (i, replace_random_words(generate_text(i % 20, 150), i, 40)) for i in range(60)
]
LOW_QUALITY_ROWS = [
    (100 + i, generate_text(i, 100).replace(" ", "$$ ")) for i in range(20)
]


@pytest.mark.parametrize("target", [TARGET, []])
def test_entropies_match_reference_for_any_broadcast_limit(spark, target):
    rows = TARGET + LOW_QUALITY_ROWS + EDGE_CASE_ROWS
    losses = defaultdict(lambda: ([], []))
    for model_index, model in enumerate(build_reference_models(target, rows)):
        for doc_id, text in rows:
            losses[doc_id][model_index].extend(
                -math.log2(model.probability(*bigram)) for bigram in model.bigrams(text)
            )

    docs_df = make_documents_df(spark, rows)
    models = fit_models(make_documents_df(spark, target), docs_df)
    for broadcast_bigrams in (1, 2000, 10**9):
        result = cross_entropy_difference(docs_df, models, broadcast_bigrams).collect()
        assert len(result) == len(losses)
        for doc_id, *metrics in result:
            target_entropy, background_entropy = (
                sum(bits) / len(bits) for bits in losses[doc_id]
            )
            assert metrics == pytest.approx(
                [
                    len(losses[doc_id][0]),
                    target_entropy,
                    background_entropy,
                    target_entropy - background_entropy,
                ]
            )


@pytest.mark.parametrize(
    ("broadcast_words", "broadcast_bigrams"), [(0, 10**9), (150, 2000)]
)
def test_entropies_match_reference_for_non_broadcast_words(
    spark, broadcast_words, broadcast_bigrams
):
    background = TARGET + LOW_QUALITY_ROWS + EDGE_CASE_ROWS
    rows = [
        *background,
        (500, replace_random_words(generate_text("unseen", 200), 0, 50)),
    ]
    losses = defaultdict(lambda: ([], []))
    for model_index, model in enumerate(build_reference_models(TARGET, background)):
        for doc_id, text in rows:
            losses[doc_id][model_index].extend(
                -math.log2(model.probability(*bigram)) for bigram in model.bigrams(text)
            )

    models = fit_models(
        make_documents_df(spark, TARGET),
        make_documents_df(spark, background),
        broadcast_words=broadcast_words,
    )
    assert len(models.vocabulary.words) <= broadcast_words
    result = cross_entropy_difference(
        make_documents_df(spark, rows), models, broadcast_bigrams
    ).collect()
    assert len(result) == len(losses)
    for doc_id, *metrics in result:
        target_entropy, background_entropy = (
            sum(bits) / len(bits) for bits in losses[doc_id]
        )
        assert metrics == pytest.approx(
            [
                len(losses[doc_id][0]),
                target_entropy,
                background_entropy,
                target_entropy - background_entropy,
            ]
        )


def test_vocabulary_retains_over_a_million_words_seen_twice(spark):
    texts = [
        " ".join(f"{i:x}" for i in range(start, start + 1000))
        for start in range(0, 1_060_000, 1000)
    ]
    target_text = texts[0]
    background_text = texts[1]
    oov_text = texts[2].replace(" ", "$ ") + "$"
    models = fit_models(
        make_documents_df(spark, [(1, target_text)] * 2),
        make_documents_df(spark, list(enumerate(texts[1:] * 2))),
    )
    docs_df = make_documents_df(
        spark, [(1, target_text), (2, oov_text), (3, background_text)]
    )
    scores = {
        row.doc_id: row.score
        for row in cross_entropy_difference(docs_df, models).collect()
    }
    assert scores[1] + 10 < scores[2] < scores[3] - 10


def test_scoring_with_rare_words_shuffles_few_bytes_per_word(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    words = np.exp(np.random.default_rng(0).uniform(0, 11, (2000, 1000))).astype(int)
    docs_df = make_documents_df(
        spark,
        [
            (i, " ".join(map(str, doc_words)))
            for i, doc_words in enumerate(words.tolist())
        ],
    )
    scores_df = cross_entropy_difference(
        docs_df,
        fit_models(docs_df.filter("doc_id < 500"), docs_df, broadcast_words=30_000),
        2000,
    )
    existing_files = list_shuffle_files()
    assert len(scores_df.collect()) == len(words)
    assert (
        0
        < sum(path.stat().st_size for path in list_shuffle_files() - existing_files)
        / words.size
        < 7
    )


def test_smoothed_probabilities_sum_to_one():
    for model in build_reference_models(TARGET, TARGET + LOW_QUALITY_ROWS):
        tokens = [*model.vocabulary, "unknown", "end"]
        for context in tokens[-5:]:
            assert sum(
                model.probability(context, token) for token in tokens
            ) == pytest.approx(1)


def test_held_out_in_domain_text_scores_lower(spark):
    docs_df = make_documents_df(spark, TARGET + LOW_QUALITY_ROWS)
    models = fit_models(make_documents_df(spark, TARGET[:50]), docs_df)
    scores = {
        row.doc_id: row.score
        for row in cross_entropy_difference(docs_df, models).collect()
    }
    assert max(scores[doc_id] for doc_id, _ in TARGET[50:]) < min(
        scores[doc_id] for doc_id, _ in LOW_QUALITY_ROWS
    )


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        cross_entropy_difference(empty_df, fit_models(empty_df, empty_df)).count() == 0
    )
