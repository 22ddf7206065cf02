"""Deduplication operators that keep one complete row per key.

Unlike plain `dropDuplicates`, these select the retained row by an explicit ordering. Each task reduces its
duplicates to one row per key before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from sluicebox.model import EVENT_KEY, EVENT_SCHEMA, MESSAGE_ORDER
from sluicebox.operators.quality import parse_valid_events

# Spark rejects ranking on a stream because it only ranks within each micro-batch, which is the intended behavior here.
BATCH_RANKING_CONF = {"spark.sql.streaming.unsupportedOperationCheck": "false"}


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **extras: Column
) -> DataFrame:
    """Return the first row per key by `order`, treating null keys as equal. `extras` are additional aggregates."""
    return _select_row_per_key(rows, keys, order, extras, last=False)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **extras: Column
) -> DataFrame:
    """Return the last row per key by `order`, treating null keys as equal. `extras` are additional aggregates."""
    return _select_row_per_key(rows, keys, order, extras, last=True)


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Emit one row per key: the first by `order` in the first micro-batch that contains the key.

    Start the query with `BATCH_RANKING_CONF`. Ranking and stateful deduplication share one shuffle. The state store
    holds only keys and never evicts them, so a batch costs one lookup per key it contains, regardless of state size.
    """
    ranked_df = stream_df.withColumn(
        "_place", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter("_place = 1").drop("_place").dropDuplicates(list(keys))


def with_selected_flag(
    rows: DataFrame, selected_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add `flag_column`, true for exactly one row per key in `selected_df`. Null keys are treated as equal.

    A join cannot distinguish duplicate rows, so a marker row is sorted first for each selected key and flags the next row.
    """
    markers_df = selected_df.select(*keys, lit(True).alias("_is_mark"))
    combined_df = rows.withColumn("_is_mark", lit(False)).unionByName(
        markers_df, allowMissingColumns=True
    )
    follows_marker = lag("_is_mark", default=False).over(
        Window.partitionBy(*keys).orderBy(desc("_is_mark"))
    )
    return (
        combined_df.withColumn(flag_column, follows_marker)
        .filter(~col("_is_mark"))
        .drop("_is_mark")
    )


def cleanse(messages: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Parse a batch of messages into silver rows, keeping the first valid message for each event ID."""
    deduplicated_df = first_per_key(
        parse_valid_events(messages, schema), EVENT_KEY, MESSAGE_ORDER
    )
    return deduplicated_df.select(*schema.names, "event_date")


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extras: dict[str, Column],
    last: bool,
) -> DataFrame:
    agg_fn, agg_by_fn = (F.max, max_by) if last else (F.min, min_by)
    sort_key = struct(*order)
    value_struct = struct(
        *[name for name in rows.columns if name not in (*keys, *order)]
    )
    deduplicated_df = rows.groupBy(*keys).agg(
        agg_fn(sort_key).alias("_rank"),
        agg_by_fn(value_struct, sort_key).alias("_rest"),
        *[column.alias(name) for name, column in extras.items()],
    )
    return deduplicated_df.select(*keys, "_rank.*", "_rest.*", *extras).select(
        *rows.columns, *extras
    )
