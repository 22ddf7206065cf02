"""A quality classifier trained with co-training (Blum and Mitchell, 1998).

One logistic regression model uses a document's content features and another its page metadata. In each round, both
score all unlabelled documents, and each model's most confident predictions become pseudo-labels for the other.
Finally, each view is calibrated on held-out labels, and their log-likelihood ratios are summed.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, lit, row_number, xxhash64

from sluicebox.llm.arrays import sigmoid
from sluicebox.llm.batches import (
    Batches,
    to_binary_array,
    to_byte_buffer,
    iter_text_slices,
)
from sluicebox.llm.labels import balanced_sample, clean_labels
from sluicebox.llm.scratch import keep, scratch_tables
from sluicebox.llm.views import (
    CONTENT_WIDTH,
    METADATA_WIDTH,
    extract_content_features,
    extract_metadata_features,
)
from sluicebox.llm.words import NON_SPACE_BYTE_MAP, hash_words

_FEATURE_WIDTH = CONTENT_WIDTH + METADATA_WIDTH
_VIEW_SLICES = (slice(0, CONTENT_WIDTH), slice(CONTENT_WIDTH, _FEATURE_WIDTH))
_SCORES_SCHEMA = "doc_id long, content_score double, metadata_score double, score double, pseudo_labelled boolean"
_RIDGE_PENALTY = 0.03
_NEWTON_STEPS = 25
_CALIBRATION_STRIDE = 4
_MAX_CONFIDENCE = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Each model uses at most `2 * (seeds_per_class + exchanges * picks_per_class)` documents."""

    seeds_per_class: int = 4000
    exchanges: int = 3
    picks_per_class: int = 500
    min_confidence: float = 0.9
    pseudo_label_weight: float = 0.3
    # Categorical metadata columns, such as the page's source.
    categories: tuple[str, ...] = ("source", "lang")


class _WeightedExamples(NamedTuple):
    features: np.ndarray
    targets: np.ndarray
    weights: np.ndarray


def score_quality(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Train on `labels` (doc_id, label), where 1 means high quality, and score every row of `docs` from 0 to 1.

    Returns `doc_id`, the calibrated `content_score` and `metadata_score`, the combined `score`, and whether the
    document was `pseudo_labelled` in any round. Unless both classes have labelled documents, all scores equal the
    smoothed fraction of positive labels, which is 0.5 if there are no labels.

    Null text is treated as empty, and a null category is a separate category. Rows are scored independently, so null
    and duplicate ids pass through. Other columns are ignored, and empty input produces an empty result.
    """
    labels = clean_labels(labels)
    label_counts = dict(labels.groupBy("label").count().collect())
    prior = np.log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1))
    categories = array(*(F.hash(lit(name), name) for name in settings.categories)).cast(
        "array<int>"
    )
    pages = docs.select(
        col("doc_id").cast("long"), "text", categories.alias("categories")
    )

    with scratch_tables(docs.sparkSession) as materialize:
        doc_features = pages.mapInArrow(
            _extract_features, "doc_id long, features binary"
        )
        doc_features = materialize(
            doc_features.withColumn("key", xxhash64("doc_id", "features"))
        )
        seeds = _collect_features(
            doc_features, balanced_sample(labels, settings.seeds_per_class), "doc_id"
        ).sort_by("label")
        features = _to_feature_matrix(seeds["features"].combine_chunks())
        classes = seeds["label"].to_numpy()
        calibration_mask = np.arange(len(classes)) % _CALIBRATION_STRIDE == 0
        training_sets = [
            [
                _balance_class_weights(
                    features[~calibration_mask, view], classes[~calibration_mask]
                )
            ]
            for view in _VIEW_SLICES
        ]

        pseudo_labelled_keys = np.empty(0, np.int64)
        for _ in range(settings.exchanges):
            selected = _select_pseudo_labels(
                doc_features,
                labels,
                [_fit_logistic_regression(examples) for examples in training_sets],
                pseudo_labelled_keys,
                settings,
            )
            selected_features, pseudo_labels = (
                _to_feature_matrix(selected["features"].combine_chunks()),
                selected["label"].to_numpy(),
            )
            for view_idx, view in enumerate(_VIEW_SLICES):
                from_other_view = selected["view"].to_numpy() != view_idx
                weights = np.full(from_other_view.sum(), settings.pseudo_label_weight)
                training_sets[view_idx].append(
                    _WeightedExamples(
                        selected_features[from_other_view, view],
                        pseudo_labels[from_other_view],
                        weights,
                    )
                )
            pseudo_labelled_keys = np.union1d(
                pseudo_labelled_keys, selected["key"].to_numpy()
            )

        models = [_fit_logistic_regression(examples) for examples in training_sets]
        scales = [
            _fit_platt_scaling(logits, classes[calibration_mask])
            for logits in _compute_view_logits(models, features[calibration_mask])
        ]
        return keep(
            doc_features.mapInArrow(
                partial(_score_batches, models, scales, prior, pseudo_labelled_keys),
                _SCORES_SCHEMA,
            )
        )


def _extract_features(batches: Batches) -> Batches:
    for batch in iter_text_slices(batches):
        texts = batch["text"]
        categories = batch["categories"].flatten().to_numpy().reshape(len(batch), -1)
        words = hash_words(texts, NON_SPACE_BYTE_MAP)
        features = np.hstack(
            [
                extract_content_features(texts, words),
                extract_metadata_features(texts, words, categories),
            ]
        ).astype(np.float16)
        packed = to_binary_array(
            features.ravel(), np.arange(len(batch) + 1) * _FEATURE_WIDTH
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "features": packed})


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return (
        to_byte_buffer(features)[0]
        .view(np.float16)
        .reshape(-1, _FEATURE_WIDTH)
        .astype(np.float64)
    )


def _collect_features(
    doc_features: DataFrame, sample: DataFrame, join_key: str
) -> pa.Table:
    """Collect a size-bounded sample to the driver with one feature vector per row, in deterministic order."""
    joined = (
        doc_features.join(broadcast(sample), join_key)
        .groupBy(sample.columns)
        .agg(F.max("features").alias("features"))
    )
    return joined.toArrow().sort_by([(name, "ascending") for name in sample.columns])


def _select_pseudo_labels(
    doc_features: DataFrame,
    labels: DataFrame,
    models: list[np.ndarray],
    taught: np.ndarray,
    settings: CoTrainingConfig,
) -> pa.Table:
    """Select the most confident predictions on unlabelled documents per view and class, skipping keys in `taught`."""
    min_margin = np.log(settings.min_confidence / (1 - settings.min_confidence))

    def predict_confident_labels(batches: Batches) -> Batches:
        for batch in batches:
            is_new = ~np.isin(batch["key"].to_numpy(), taught)
            for view_idx, logits in enumerate(
                _compute_view_logits(models, _to_feature_matrix(batch["features"]))
            ):
                columns = {
                    "view": np.full(len(batch), view_idx),
                    "label": 1 * (logits > 0),
                    "margin": np.abs(logits),
                }
                rows = pa.record_batch(
                    {"doc_id": batch["doc_id"], "key": batch["key"]} | columns
                )
                yield rows.filter(is_new & (np.abs(logits) >= min_margin))

    predictions = doc_features.mapInArrow(
        predict_confident_labels,
        "doc_id long, key long, view long, label long, margin double",
    )
    # Spark applies the top-k limit within each task before shuffling for this window.
    rank = row_number().over(
        Window.partitionBy("view", "label").orderBy(desc("margin"), "key")
    )
    ranked = predictions.join(labels, "doc_id", "left_anti").withColumn("rank", rank)
    top_predictions = ranked.filter(col("rank") <= settings.picks_per_class)
    return _collect_features(
        doc_features, top_predictions.select("key", "view", "label"), "key"
    )


def _balance_class_weights(
    features: np.ndarray, classes: np.ndarray
) -> _WeightedExamples:
    """Weight examples so both classes have equal total weight. If a class is missing, all weights are zero."""
    counts = np.bincount(classes, minlength=2)
    return _WeightedExamples(
        features, classes, counts.all() * len(classes) / (2 * counts[classes])
    )


def _fit_logistic_regression(examples: list[_WeightedExamples]) -> np.ndarray:
    """Fit ridge logistic regression using damped Newton steps. The last coefficient is the intercept."""
    features, targets, weights = map(np.concatenate, zip(*examples))
    feature_means = features.sum(axis=0) / max(len(features), 1)
    inputs = np.column_stack([features - feature_means, np.ones(len(features))])

    def loss(coefs: np.ndarray) -> float:
        logits = inputs @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + _RIDGE_PENALTY * coefs @ coefs / 2
        )

    coefs = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(inputs @ coefs)
        hessian = (
            inputs.T * (weights * probs * (1 - probs))
        ) @ inputs + _RIDGE_PENALTY * np.eye(len(coefs))
        step = np.linalg.solve(
            hessian, inputs.T @ (weights * (probs - targets)) + _RIDGE_PENALTY * coefs
        )
        if np.abs(step).max() < 1e-4:
            break
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
    coefs[-1] -= feature_means @ coefs[:-1]
    return coefs


def _fit_platt_scaling(logits: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Fit class-balanced Platt scaling: a linear map from a view's soft-clipped logits to log-likelihood ratios."""
    n_per_class = len(classes) / 2
    smoothed_targets = (classes * n_per_class + 1) / (n_per_class + 2)
    return _fit_logistic_regression(
        [
            _balance_class_weights(
                _soft_clip_logits(logits)[:, None], classes
            )._replace(targets=smoothed_targets)
        ]
    )


def _soft_clip_logits(logits: np.ndarray) -> np.ndarray:
    """Soft-clip logits with tanh so that low-quality outliers do not flatten the calibration for other documents."""
    return _MAX_CONFIDENCE * np.tanh(logits / _MAX_CONFIDENCE)


def _compute_view_logits(
    models: list[np.ndarray], features: np.ndarray
) -> list[np.ndarray]:
    return [
        (features[:, view] * model[:-1]).sum(axis=1) + model[-1]
        for model, view in zip(models, _VIEW_SLICES)
    ]


def _score_batches(
    models: list[np.ndarray],
    scales: list[np.ndarray],
    prior: float,
    taught: np.ndarray,
    batches: Batches,
) -> Batches:
    for batch in batches:
        clipped_logits = map(
            _soft_clip_logits,
            _compute_view_logits(models, _to_feature_matrix(batch["features"])),
        )
        content_llr, metadata_llr = map(np.polyval, scales, clipped_logits)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "content_score": sigmoid(prior + content_llr),
                "metadata_score": sigmoid(prior + metadata_llr),
                "score": sigmoid(prior + content_llr + metadata_llr),
                "pseudo_labelled": np.isin(batch["key"].to_numpy(), taught),
            }
        )
