"""Build training sequences from raw documents: clean, deduplicate, decontaminate and pack.

Each stage takes the SparkSession, the previous stage's output and the input table directory. Every stage except
the last preserves its input schema. See each stage's operator for how it handles null, empty and duplicate
rows. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.llm.command import run_job
from sluicebox.llm.decontamination import drop_leaks
from sluicebox.llm.jaccard import SimilarityConfig, drop_near_duplicates
from sluicebox.llm.packing import bucket_sequences
from sluicebox.llm.quality_rules import clean_documents
from sluicebox.llm.queries import read_table, build_token_chunks
from sluicebox.llm.repeats import remove_repeats
from sluicebox.llm.scratch import keep, scratch_tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are null, short, repetitive or lose too much text."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard threshold of 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicated passages of at least 200 bytes and drop documents left empty."""
    return remove_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased item from the benchmark table in `sf_dir`."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and return one row of token IDs per training sequence, bucketed by power-of-two length."""
    return bucket_sequences(build_token_chunks(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as materialize:
        for stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    run_job([run], __doc__)
