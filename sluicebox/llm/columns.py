"""Column expressions and small DataFrames shared by several operators."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    inline,
    length,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

ROW_KEY = ["id", "version"]
_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def row_key() -> list[Column]:
    """Return the `ROW_KEY` columns, which identify a document even if its id is null or shared with another text."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        xxhash64("text").alias("version"),
    ]


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's intermediate columns."""
    return struct("*").alias("row")


def unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Reverse `pack_row` and replace the text. If `n_chars` is present, recompute it where the text changed."""
    row = col("row").withField("text", text)
    row_schema = packed_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        n_chars = when(text.eqNullSafe(col("row.text")), col("row.n_chars")).otherwise(
            length(text)
        )
        row = row.withField("n_chars", n_chars.cast(row_schema["n_chars"].dataType))
    return packed_df.select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. A direct reference inside a lambda is re-evaluated per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def once(value: Column) -> Column:
    """Wrap `value` so that the optimizer cannot inline it into downstream filters and projections."""
    return explode(array(value))


def concat_with_lookahead(phrases: Column, offset: int) -> Column:
    """Join each string to the one `offset` positions ahead with a space; null where that is out of bounds."""
    shifted = F.slice(phrases, offset + 1, size(phrases))
    return zip_with(phrases, shifted, lambda left, right: concat(left, lit(" "), right))


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema_ddl: str
) -> DataFrame:
    """Embed a small parameter table in the query plan as a literal, so reading it starts no Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(rows)), f"array<struct<{schema_ddl}>>"))
    )
