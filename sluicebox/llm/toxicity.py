"""Score whole texts for toxicity with a convolutional network, and calibrate a threshold per language."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    lower,
    max_by,
    sequence,
    size,
    struct,
    try_divide,
    xxhash64,
)

from sluicebox.llm.batches import to_list_array, broadcast_compressed, make_text_udf
from sluicebox.llm.labels import balanced_sample, clean_labels
from sluicebox.llm.scratch import keep, scratch_tables
from sluicebox.llm.text_cnn import HASH_BUCKET_BITS, TextCNNConfig, TextCNN
from sluicebox.llm.words import ALPHANUMERIC_BYTE_MAP, hash_words

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 100
_STEM_BYTES = (4, 6)
_FEATURES_PER_WORD = 1 + len(_STEM_BYTES)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 4000,
    max_words: int = 6_000_000,
    architecture: TextCNNConfig = TextCNNConfig(),
) -> TextCNN:
    """Train a toxicity classifier on the documents in `labels` (doc_id, label), where 1 means toxic.

    The training sample is capped at `per_class` whole texts per class and `max_words` words in total. The bias is then
    adjusted to the class prior of the full label set. Unless both classes have a labelled text, the model always
    predicts the smoothed fraction of toxic labels, which is 1/3 when there are no labels.
    """
    labels = clean_labels(labels)
    sample = _collect_encoded_sample(
        docs, balanced_sample(labels, per_class), max_words
    )
    model = TextCNN(architecture)
    targets = sample["label"].to_numpy()
    if 0 < targets.sum() < len(targets):
        model.fit(
            [
                buckets.values.to_numpy().reshape(-1, _FEATURES_PER_WORD)
                for buckets in sample["slots"]
            ],
            targets,
        )
        model.bias -= math.log(targets.sum() / (len(targets) - targets.sum()))
    label_counts = dict(labels.groupBy("label").count().collect())
    model.bias += math.log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 2))
    return model


def score_toxicity(docs: DataFrame, model: TextCNN, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `score`, the language's `threshold` and `toxic` (score >= threshold) per input row.

    Scores range from 0 to 1 and depend only on the text; `labels` is used only to calibrate the thresholds. Null or
    empty text is scored as having no words, and a null language forms its own group. Rows are scored independently,
    so null and duplicate ids pass through. Other columns are ignored, and empty input returns an empty result.
    """
    get_model = broadcast_compressed(docs.sparkSession, model)

    def score(texts: pa.Array) -> pa.Array:
        buckets, offsets = _hash_word_features(texts)
        return pa.array(get_model().probabilities(np.split(buckets, offsets[1:-1])))

    scored = keep(
        docs.select(
            "doc_id",
            "lang",
            make_text_udf(score, "double")(lower("text")).alias("score"),
        )
    )
    thresholds = keep(
        tune_language_thresholds(scored.join(clean_labels(labels), "doc_id")).toDF(
            "language", "threshold"
        )
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return scored.join(
        thresholds, col("lang").eqNullSafe(col("language")), "left"
    ).select(
        "doc_id",
        "lang",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("toxic"),
    )


def tune_language_thresholds(
    labelled_scores: DataFrame, min_per_class: int = 10
) -> DataFrame:
    """Find each language's F1-maximizing threshold, in steps of 0.01, from rows of `lang`, `score` and `label`.

    Ties go to the threshold closest to the default. Languages with too few labels in either class are omitted.
    """
    step = floor(col("score") * _THRESHOLD_STEPS)
    histogram = labelled_scores.groupBy("lang", step.alias("step")).agg(
        F.sum("label").alias("toxic"), count("*").alias("n")
    )
    flagged = (col("step") >= col("cut")).cast("int")
    f1 = try_divide(
        2 * F.sum(flagged * col("toxic")), F.sum(flagged * col("n")) + F.sum("toxic")
    )
    minority_count = least(F.sum("toxic"), F.sum("n") - F.sum("toxic"))
    threshold = col("cut") / _THRESHOLD_STEPS
    return (
        histogram.withColumn(
            "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(f1.alias("f1"), minority_count.alias("smaller_class"))
        .filter(col("smaller_class") >= min_per_class)
        .groupBy("lang")
        .agg(
            max_by(
                threshold, struct("f1", -F.abs(threshold - DEFAULT_THRESHOLD), "cut")
            ).alias("threshold")
        )
    )


def _collect_encoded_sample(
    docs: DataFrame, sampled_labels: DataFrame, max_words: int
) -> pa.Table:
    """Collect the `label` and hashed features (`slots`) of the sampled documents, up to `max_words` words in total."""

    def encode(texts: pa.Array) -> pa.Array:
        buckets, offsets = _hash_word_features(texts)
        return to_list_array(buckets.ravel(), _FEATURES_PER_WORD * offsets)

    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduplicated = texts.groupBy("doc_id", "label").agg(
        lower(F.max("text")).alias("text")
    )
    with scratch_tables(docs.sparkSession) as store:
        encoded = store(
            deduplicated.select(
                "doc_id",
                "label",
                make_text_udf(encode, "array<int>")("text").alias("slots"),
            )
        )
        hash_order = Window.orderBy(xxhash64("doc_id", "label"), "doc_id")
        cumulative_words = F.sum(size("slots") / _FEATURES_PER_WORD).over(hash_order)
        within_budget = encoded.select(
            "doc_id", cumulative_words.alias("words")
        ).filter(col("words") <= max_words)
        return (
            encoded.join(broadcast(within_budget), "doc_id", "left_semi")
            .toArrow()
            .sort_by("doc_id")
        )


def _hash_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(texts, ALPHANUMERIC_BYTE_MAP)
    stem_buckets = [
        words.stem_slots(HASH_BUCKET_BITS, stem_bytes) for stem_bytes in _STEM_BYTES
    ]
    return np.column_stack([words.slots(HASH_BUCKET_BITS), *stem_buckets]), words.bounds
