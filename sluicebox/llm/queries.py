"""Queries that run each corpus operator with its production settings on a directory of tables.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet` (doc_id, quality,
toxic) and `benchmark.parquet` (item_id, text). Large outputs are reduced to counts and digests.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from sluicebox.llm.cotraining import score_quality
from sluicebox.llm.decontamination import find_leaks
from sluicebox.llm.jaccard import SimilarityConfig, cluster_near_duplicates
from sluicebox.llm.labels import held_out, select_training_labels
from sluicebox.llm.licenses import scan_licenses
from sluicebox.llm.lm_scoring import cross_entropy_difference, fit_models
from sluicebox.llm.packing import bucket_sequences, tokenize_and_chunk
from sluicebox.llm.quality_rules import quality_report
from sluicebox.llm.repeats import find_repeats
from sluicebox.llm.toxicity import score_toxicity, train_toxicity
from sluicebox.operators.joins import prefilter_by_source_keys

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and chunk documents with the word-level tokenizer, loaded from `$TOKENIZER_DIR` by default."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_chunk(
        docs, tokenizer_file, END_OF_DOCUMENT_ID, word_by_word=True
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood of being high quality from its content and page metadata."""
    labels = select_training_labels(read_table(spark, data_dir, "labels"), "quality")
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    return _with_prediction(scored.withColumn("kept", col("score") >= 0.5))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag scores that meet the threshold for its language."""
    docs = read_table(spark, data_dir, "documents")
    labels = select_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    return _with_prediction(score_toxicity(docs, train_toxicity(docs, labels), labels))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("matches")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on 3-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.9),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's training sequence assignment and a checksum of its token ids."""
    chunks = build_token_chunks(read_table(spark, data_dir, "documents"))
    return bucket_sequences(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum overlap scores."""
    leak_report = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    max_scores = [
        coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
        for name in ("cosine", "lcs_share")
    ]
    item_ids = array_join(col("leaks.item_id").cast("array<string>"), ",")
    return leak_report.select(
        "doc_id",
        "contaminated",
        size("leaks").alias("n_items"),
        item_ids.alias("items"),
        *max_scores,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between models of text labelled high quality and of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    positives = select_training_labels(
        read_table(spark, data_dir, "labels"), "quality"
    ).filter("label = 1")
    positives = positives.select(col("doc_id").cast(docs.schema["doc_id"].dataType))
    target_docs = prefilter_by_source_keys(
        docs, positives, ["doc_id"], positives.count()
    ).join(positives, "doc_id", "left_semi")
    return cross_entropy_difference(docs, fit_models(target_docs, docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a digest of the rest."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line-level cleaning metrics for each document and whether it passes the quality filter."""
    return quality_report(read_table(spark, data_dir, "documents")).drop("clean_text")


JOBS = (
    *(
        line_quality,
        quality_scores,
        toxicity_scores,
        language_model_scores,
        license_scan,
    ),
    *(near_duplicate_classes, repeated_passages, benchmark_leaks, packed_sequences),
)


def _with_prediction(scored: DataFrame) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    other_columns = [name for name in scored.columns if name not in ("doc_id", "score")]
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *other_columns
    )
