"""Parse raw messages into typed events. All functions except `preview_messages` support batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from sluicebox.functions import payload
from sluicebox.functions.clock import utc_date
from sluicebox.model import EVENT_SCHEMA, MESSAGE_POSITION_COLUMNS
from sluicebox.operators.projection import with_pushdown_barrier

TOKENS_COLUMN = "tokens"


def decode(messages: DataFrame) -> DataFrame:
    """Return each message's position and timestamp, with its key and value decoded as UTF-8 (null if invalid)."""
    return messages.select(
        *MESSAGE_POSITION_COLUMNS,
        "timestamp",
        payload.decode_utf8("key").alias("key_text"),
        payload.decode_utf8("value").alias("value_text"),
    )


def preview_messages(messages: DataFrame, limit: int = 20) -> DataFrame:
    """Decode and return the oldest `limit` messages in a batch."""
    return decode(messages.orderBy("timestamp", *MESSAGE_POSITION_COLUMNS).limit(limit))


def with_tokens(messages: DataFrame, field_names: list[str] | None) -> DataFrame:
    """Add `tokens`: the requested payload fields, or a map of all fields if given None. Null for malformed payloads."""
    text = col("_text")
    is_canonical = col("_is_plain")
    tokens = payload.extract_tokens(col("_scanned"))
    if field_names is not None:
        tokens = when(
            is_canonical, payload.extract_canonical_tokens(text, field_names)
        ).otherwise(tokens)
    # Each step references its input several times, so intermediate results get their own columns.
    return (
        messages.withColumn("_text", payload.decode_utf8("value"))
        .withColumn(
            "_is_plain",
            lit(field_names is not None) & payload.is_canonical_payload(text),
        )
        .withColumn(
            "_scanned", payload.scan_payload(when(~is_canonical, text), field_names)
        )
        .withColumn(TOKENS_COLUMN, tokens)
        .drop("_text", "_is_plain", "_scanned")
    )


def get_token(field_name: str) -> Column:
    """Return the token for a payload field. Requires `with_tokens`."""
    return col(TOKENS_COLUMN)[payload.STRING_MARKER + field_name]


def parse_messages(messages: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Parse each message into one row with the fields of `schema`. Missing or mistyped fields are null.

    The output includes the position columns, `value` and `tokens`. The message timestamp is renamed to `sent_at`.
    """
    envelope_df = messages.select(
        *MESSAGE_POSITION_COLUMNS, col("timestamp").alias("sent_at"), "value"
    )
    conflicting_names = set(schema.names) & {*envelope_df.columns, TOKENS_COLUMN}
    if conflicting_names:
        raise ValueError(
            f"payload fields may not be named like message columns: {sorted(conflicting_names)}"
        )
    fields = {
        field.name: payload.cast_token(get_token(field.name), field.dataType)
        for field in schema
    }
    return with_pushdown_barrier(with_tokens(envelope_df, schema.names), fields)


def with_event_date(events: DataFrame) -> DataFrame:
    """Set `event_date` to the UTC date of the event timestamp."""
    return events.withColumn("event_date", utc_date("timestamp"))
