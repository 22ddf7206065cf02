"""Data quality checks for required fields, schema conformance and business rules, for batch and streaming."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, when
from pyspark.sql.types import StringType, StructField, StructType

from sluicebox.functions import payload
from sluicebox.functions.clock import shift_timestamp
from sluicebox.functions.predicates import all_of
from sluicebox.model import (
    CLOCK_SKEW_TOLERANCE,
    EVENT_SCHEMA,
    KNOWN_TYPES,
    MESSAGE_POSITION_COLUMNS,
    REQUIRED_FIELDS,
)
from sluicebox.operators.parsing import (
    TOKENS_COLUMN,
    parse_messages,
    get_token,
    with_event_date,
    with_tokens,
)

Rules = Mapping[str, Column]


def is_valid(required_fields: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """Check whether all required fields are non-null. Empty strings count as present."""
    return all_of(col(name).isNotNull() for name in required_fields)


def is_future_event(
    tolerance: timedelta = CLOCK_SKEW_TOLERANCE, arrival_column: str = "received_at"
) -> Column:
    """Check whether the event time exceeds the arrival time by more than the clock skew tolerance."""
    return col("timestamp") > shift_timestamp(arrival_column, tolerance)


def parse_valid_events(
    messages: DataFrame,
    schema: StructType = EVENT_SCHEMA,
    required_fields: Sequence[str] = REQUIRED_FIELDS,
) -> DataFrame:
    """Parse messages, keep the events that have all required fields and add `event_date`."""
    return with_event_date(
        parse_messages(messages, schema)
        .drop("value", TOKENS_COLUMN)
        .filter(is_valid(required_fields))
    )


def with_rejection_reason(
    messages: DataFrame,
    schema: StructType = EVENT_SCHEMA,
    required_fields: Sequence[str] = REQUIRED_FIELDS,
) -> DataFrame:
    """Parse messages and add `reason`: the first validation failure, or null if the message is valid."""
    reason = when(col(TOKENS_COLUMN).isNull(), "malformed_json")
    for name in required_fields:
        reason = reason.when(get_token(name).isNull(), f"missing_{name}")
    for name in required_fields:
        reason = reason.when(col(name).isNull(), f"bad_{name}")
    return (
        parse_messages(messages, schema)
        .withColumn("reason", reason)
        .drop(TOKENS_COLUMN)
    )


def check_schema(messages: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Validate each message against `schema`, reporting each field as ok, missing, mistyped or in a malformed payload.

    This is stricter than parsing, which coerces numbers to strings for string fields.
    """

    def get_field_status(field: StructField) -> Column:
        token = get_token(field.name)
        if field.dataType == StringType():
            matches_type = payload.is_string(token)
        else:
            matches_type = payload.cast_token(token, field.dataType).isNotNull()
        return (
            when(col(TOKENS_COLUMN).isNull(), "malformed")
            .when(token.isNull(), "missing")
            .when(matches_type, "ok")
            .otherwise("mistyped")
        )

    statuses = {f"{field.name}_status": get_field_status(field) for field in schema}
    status_df = (
        with_tokens(messages, schema.names)
        .withColumns(statuses)
        .select(*MESSAGE_POSITION_COLUMNS, *statuses)
    )
    return status_df.withColumn(
        "conforms", all_of(col(name) == "ok" for name in statuses)
    )


def standard_rules() -> Rules:
    """Return the business rules for incoming events, beyond the required-field checks."""
    return {
        "has_id": col("event_id") != "",
        "known_type": col("event_type").isin(*KNOWN_TYPES),
        "positive_user": col("user_id") >= 1,
        "not_future": ~is_future_event(),
    }


def message_rules() -> Rules:
    """Return the business rules for valid messages, keyed by the status assigned on failure."""
    return {
        "empty_id": col("event_id") != "",
        "unknown_type": col("event_type").isin(*KNOWN_TYPES),
    }


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule that evaluates to false or null, or null if all rules pass."""
    return coalesce(*_rule_failure_columns(rules))


def with_failed_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Add `failed_rules`, the comma-separated names of the rules that are false or null for the row."""
    return df.withColumn("failed_rules", concat_ws(",", *_rule_failure_columns(rules)))


def _rule_failure_columns(rules: Rules) -> list[Column]:
    return [when(~rule.eqNullSafe(True), name) for name, rule in rules.items()]
