"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

_SYLLABLES = ("ka", "lo", "mi", "ne", "tu", "ré", "sha", "von", "ßi", "dor", "ul", "yé")
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "version",
    "row",
    "score",
    "count",
    "start",
    "bucket",
    "label",
    "kept",
    "verdict",
    "a.b",
)


def generate_text(seed: int | str, num_words: int) -> str:
    """Generate sentences of synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 3, 4, 4))))
        for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (i % 9 == 8 or i == num_words - 1) for i, word in enumerate(words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "One"),
    (9005, "ÉCOLE école \x00 😀😀 İstanbul ΟΔΟΣ é ́x <|endoftext|> it's 2024"),
    (9006, generate_text("long", 30_000)),
    (9007, "z" * 3000),
    (9008, generate_text("twice", 70)),
    (9008, generate_text("twice", 70)),
    (9009, generate_text("one version", 70)),
    (9009, generate_text("another version", 70)),
    (None, generate_text("no id", 70)),
    (None, None),
    (-(2**63), generate_text("least id", 25)),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame with some null metadata and conflicting column names."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return docs.select(
        "*",
        when(col("doc_id") % 3 == 0, "en")
        .when(col("doc_id") % 3 == 1, "fr")
        .alias("lang"),
        when(col("doc_id") % 2 == 0, "crawl").alias("source"),
        length("text").cast("long").alias("n_chars"),
        *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS),
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def make_labels_df(
    spark: SparkSession, rows: list[tuple[int | None, int | None]]
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, label int").coalesce(1)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
