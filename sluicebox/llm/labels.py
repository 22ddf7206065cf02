"""Label utilities for the classifiers: the train/holdout split, cleaning and size-bounded sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

_NUM_FOLDS = 5


def held_out() -> Column:
    """Return whether a document is in the 20% evaluation holdout. Documents with a null id are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0, lit(False))


def select_training_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Select `doc_id` and `label_column` (aliased to `label`), excluding held-out documents."""
    return labels.filter(~held_out()).select("doc_id", col(label_column).alias("label"))


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one 0/1 label per id, dropping null ids and invalid labels. Conflicts resolve to 1."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def balanced_sample(labels: DataFrame, max_per_class: int) -> DataFrame:
    """Sample up to `max_per_class` labels from each class, selected deterministically by a hash of the id."""
    negatives, positives = (
        labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    return negatives.union(positives)
