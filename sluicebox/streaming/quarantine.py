"""Streaming jobs that quarantine bad records with a rejection reason instead of dropping them."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, StringType, StructType, TimestampType

from sluicebox.model import (
    ARRIVAL_SCHEMA,
    CLOCK_SKEW_TOLERANCE,
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    MESSAGE_POSITION_COLUMNS,
    WATERMARK_DELAY,
    build_schema,
)
from sluicebox.operators.lateness import is_behind_watermark
from sluicebox.operators.quality import (
    Rules,
    is_future_event,
    is_valid,
    with_failed_rules,
    with_rejection_reason,
)
from sluicebox.sinks.routing import route_rows
from sluicebox.sources.table import BatchId, Table
from sluicebox.streaming.runner import Run, start_foreach_batch
from sluicebox.streaming.watermarks import track_watermark

_SOURCE_METADATA_SCHEMA = build_schema(
    StructType([MESSAGE_SCHEMA[name] for name in MESSAGE_POSITION_COLUMNS]),
    sent_at=TimestampType(),
)

PARSED_SCHEMA = build_schema(_SOURCE_METADATA_SCHEMA, EVENT_SCHEMA)
REJECTED_SCHEMA = build_schema(
    _SOURCE_METADATA_SCHEMA, reason=StringType(), value=BinaryType()
)
RULE_VIOLATION_SCHEMA = build_schema(ARRIVAL_SCHEMA, failed_rules=StringType())
LATE_SCHEMA = build_schema(ARRIVAL_SCHEMA, watermark=TimestampType())
QUARANTINED_ARRIVAL_SCHEMA = build_schema(ARRIVAL_SCHEMA, status=StringType())


def start_validation(
    messages: DataFrame, parsed_table: Table, rejected_table: Table, run: Run
) -> StreamingQuery:
    """Write valid messages as parsed rows and quarantine the rest as raw bytes with a rejection reason."""
    _create_tables(messages, parsed_table, rejected_table)
    is_accepted = col("reason").isNull()
    validated_df = with_rejection_reason(messages).withColumn(
        "value", when(~is_accepted, col("value"))
    )
    return start_foreach_batch(
        validated_df,
        lambda batch_df, batch_id: route_rows(
            batch_df, is_accepted, parsed_table, rejected_table, batch_id
        ),
        run,
    )


def start_rule_check(
    df: DataFrame, rules: Rules, accepted_table: Table, rejected_table: Table, run: Run
) -> StreamingQuery:
    """Write rows that pass every named rule and quarantine the rest with their `failed_rules`."""
    _create_tables(df, accepted_table, rejected_table)
    is_accepted = col("failed_rules") == ""
    validated_df = with_failed_rules(df, rules)
    return start_foreach_batch(
        validated_df,
        lambda batch_df, batch_id: route_rows(
            batch_df, is_accepted, accepted_table, rejected_table, batch_id
        ),
        run,
    )


def start_late_split(
    events: DataFrame,
    on_time_table: Table,
    late_table: Table,
    run: Run,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Route on-time and late events to separate tables, recording the `watermark` each late event missed."""
    _create_tables(events, on_time_table, late_table)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        watermarked_df = batch_df.withColumn(
            "watermark", track_watermark(batch_df, delay, run, batch_id).current
        )
        route_rows(
            watermarked_df,
            ~is_behind_watermark(col("watermark")),
            on_time_table,
            late_table,
            batch_id,
        )

    return start_foreach_batch(events, write_batch, run)


def start_clock_skew_guard(
    arrivals: DataFrame,
    accepted_table: Table,
    quarantine_table: Table,
    run: Run,
    delay: timedelta = WATERMARK_DELAY,
    tolerance: timedelta = CLOCK_SKEW_TOLERANCE,
) -> StreamingQuery:
    """Assign each row a `status` and quarantine invalid, future-dated and late rows.

    Invalid and future-dated rows do not advance the watermark, so one client's clock skew cannot make other events late.
    """
    _create_tables(arrivals, accepted_table, quarantine_table)
    rejection_reason = when(~is_valid(), "invalid").when(
        is_future_event(tolerance), "future"
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        watermark = track_watermark(
            batch_df.filter(rejection_reason.isNull()), delay, run, batch_id
        ).current
        classified_df = batch_df.withColumn(
            "status",
            rejection_reason.when(is_behind_watermark(watermark), "late").otherwise(
                "accepted"
            ),
        )
        route_rows(
            classified_df,
            col("status") == "accepted",
            accepted_table,
            quarantine_table,
            batch_id,
        )

    return start_foreach_batch(arrivals, write_batch, run)


def _create_tables(stream: DataFrame, *tables: Table) -> None:
    for table in tables:
        table.create(stream.sparkSession)
