"""Schema drift reports on the fields and types that producers actually send.

Both reports aggregate by distinct payload shape first, so per-field processing runs once per shape.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    col,
    count,
    element_at,
    inline,
    map_keys,
    map_values,
    reverse,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from sluicebox.functions import payload
from sluicebox.functions.clock import utc_date
from sluicebox.model import EVENT_SCHEMA
from sluicebox.operators.parsing import TOKENS_COLUMN, with_tokens


def field_sets(messages: DataFrame) -> DataFrame:
    """Return each set of top-level field names (null if malformed) with its count and first and last seen times."""
    shapes_df = (
        with_tokens(messages, None)
        .groupBy(map_keys(TOKENS_COLUMN).alias("names"))
        .agg(
            count("*").alias("rows"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
    )
    field_names = sort_array(array_distinct(transform("names", payload.unmarked)))
    return shapes_df.groupBy(array_join(field_names, ",").alias("field_names")).agg(
        F.sum("rows").alias("row_count"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def field_types_by_day(
    messages: DataFrame, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Count rows by day, field and JSON type, flagging declared fields and new field/type pairs."""
    shapes_df = (
        with_tokens(messages, None)
        .groupBy(
            utc_date("timestamp").alias("message_date"),
            map_keys(TOKENS_COLUMN).alias("names"),
            transform(map_values(TOKENS_COLUMN), payload.json_type).alias("types"),
        )
        .count()
    )
    # Duplicate JSON keys use their last value. Reverse the arrays because array_position finds the first match.
    reversed_df = shapes_df.withColumns(
        {"names": reverse("names"), "types": reverse("types")}
    )
    fields = transform(
        array_distinct("names"),
        lambda name: struct(
            payload.unmarked(name).alias("field_name"),
            element_at("types", array_position("names", name).cast("int")).alias(
                "json_type"
            ),
        ),
    )
    daily_df = (
        reversed_df.select("message_date", "count", inline(fields))
        .groupBy("message_date", "field_name", "json_type")
        .agg(F.sum("count").alias("row_count"))
    )
    first_seen_date = F.min("message_date").over(
        Window.partitionBy("field_name", "json_type")
    )
    return daily_df.withColumns(
        {
            "declared": col("field_name").isin(schema.names),
            "is_new": col("message_date") == first_seen_date,
        }
    )
