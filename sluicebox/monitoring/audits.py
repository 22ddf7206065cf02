"""Reconciliation and data quality audits of the rows that cleansing dropped or retained."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from sluicebox.functions.clock import utc_date
from sluicebox.model import (
    EVENT_SCHEMA,
    GOLD_KEY,
    KNOWN_TYPES,
    MESSAGE_ORDER,
    MESSAGE_POSITION_COLUMNS,
    SILVER_KEY,
    WINDOW,
)
from sluicebox.operators.dedup import first_per_key
from sluicebox.operators.lateness import is_late_for_delay, with_prior_max_event_time
from sluicebox.operators.parsing import parse_messages
from sluicebox.operators.quality import is_valid, parse_valid_events
from sluicebox.operators.windows import count_by_window

CANDIDATE_DELAY_MINUTES = (0, 1, 5, 10, 30, 60, 360, 1440)

_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def reconcile(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the replayed, rejected, duplicate, stored and missing bronze rows per message date."""
    positions = bronze.groupBy(
        *MESSAGE_POSITION_COLUMNS, utc_date("timestamp").alias("message_date")
    ).count()
    volumes = positions.groupBy("message_date").agg(
        F.sum("count").alias("bronze_rows"), count("*").alias("messages")
    )

    # Key rejected messages by Kafka position. This deduplicates them the same way as events
    # and avoids null-key skew in the aggregation and the join.
    keyed = parse_messages(bronze).select(
        *MESSAGE_ORDER,
        is_valid().alias("is_valid"),
        when(is_valid(), col("event_id"))
        .otherwise(concat_ws(":", *MESSAGE_POSITION_COLUMNS))
        .alias("event_id"),
        when(is_valid(), utc_date("timestamp")).alias("event_date"),
    )
    silver_keys = silver.select(*SILVER_KEY, lit(True).alias("is_stored"))
    outcomes = (
        first_per_key(keyed, ["is_valid", "event_id"], MESSAGE_ORDER)
        .join(silver_keys, list(SILVER_KEY), "left")
        .groupBy(utc_date("sent_at").alias("message_date"))
        .agg(
            count("*").alias("firsts"),
            count_if(~col("is_valid")).alias("rejected_rows"),
            count("is_stored").alias("stored_rows"),
        )
    )
    daily_counts = volumes.join(outcomes, "message_date", "left").fillna(0)
    return daily_counts.select(
        "message_date",
        "bronze_rows",
        (col("bronze_rows") - col("messages")).alias("replayed_rows"),
        "rejected_rows",
        (col("messages") - col("firsts")).alias("duplicate_rows"),
        "stored_rows",
        (col("firsts") - col("rejected_rows") - col("stored_rows")).alias(
            "missing_rows"
        ),
    )


def repeated_ids(messages: DataFrame) -> DataFrame:
    """Return message, version and date counts and first and last send times for ids with multiple valid messages."""
    versions = (
        parse_valid_events(messages)
        .select(*MESSAGE_ORDER, *EVENT_SCHEMA.names)
        .distinct()
        .groupBy(EVENT_SCHEMA.names)
        .agg(
            count("*").alias("messages"),
            F.min("sent_at").alias("first"),
            F.max("sent_at").alias("last"),
        )
    )
    event_stats = versions.groupBy("event_id").agg(
        F.sum("messages").alias("message_count"),
        count("*").alias("version_count"),
        count_distinct(utc_date("timestamp")).alias("date_count"),
        F.min("first").alias("first_sent"),
        F.max("last").alias("last_sent"),
    )
    return event_stats.filter(col("message_count") > 1)


def doubtful_rows(silver: DataFrame) -> DataFrame:
    """Count rows per `event_date` with a null user, an unknown type, a non-UUID or reused id, or an incorrect date."""
    # An id appears at most once per date in silver, so the number of dates bounds each window partition.
    is_reused = count("*").over(Window.partitionBy("event_id")) > 1
    checks = {
        "null_users": col("user_id").isNull(),
        "unknown_types": ~col("event_type").isin(*KNOWN_TYPES),
        "non_uuid_ids": ~col("event_id").rlike(_UUID_PATTERN),
        "misdated_rows": col("event_date") != utc_date("timestamp"),
        "reused_ids": is_reused,
    }
    counts = [count_if(name).alias(name) for name in checks]
    return (
        silver.withColumns(checks)
        .groupBy("event_date")
        .agg(count("*").alias("row_count"), *counts)
    )


def compare_counts(
    gold: DataFrame, silver: DataFrame, window_duration: timedelta = WINDOW
) -> DataFrame:
    """Compare current gold counts with a recount of silver by window and event type, summarized per UTC day."""
    recomputed = count_by_window(silver, window_duration).withColumnRenamed(
        "event_count", "recounted"
    )
    gold_count = col("event_count")
    silver_count = col("recounted")
    return (
        gold.join(recomputed, list(GOLD_KEY), "full")
        .groupBy(utc_date("window_start").alias("window_date"))
        .agg(
            count_if(gold_count == silver_count).alias("equal_counts"),
            count_if(gold_count != silver_count).alias("differing_counts"),
            count_if(silver_count.isNull()).alias("only_in_gold"),
            count_if(gold_count.isNull()).alias("only_in_silver"),
            zeroifnull(F.sum(gold_count)).alias("gold_events"),
            zeroifnull(F.sum(silver_count)).alias("silver_events"),
        )
    )


def compute_losses_by_delay(
    arrivals: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """Count the valid arrivals dropped and the events lost under each candidate watermark delay.

    An event is lost if all its arrivals are late. All delays are evaluated in a single pass.
    """
    late_columns = {minutes: f"late_at_{minutes}" for minutes in delay_minutes}
    event_stats = (
        with_prior_max_event_time(arrivals)
        .groupBy("event_id")
        .agg(
            count("*").alias("rows"),
            *[
                count_if(is_late_for_delay(timedelta(minutes=minutes))).alias(name)
                for minutes, name in late_columns.items()
            ],
        )
    )
    loss_metrics = [
        struct(
            lit(minutes).alias("delay_minutes"),
            zeroifnull(F.sum(name)).alias("late_rows"),
            count_if(col(name) == col("rows")).alias("lost_events"),
        )
        for minutes, name in late_columns.items()
    ]
    totals = event_stats.agg(
        array(*loss_metrics).alias("outcomes"), count("*").alias("events")
    )
    per_delay = totals.select(inline("outcomes"), "events")
    return per_delay.withColumn("lost_share", try_divide("lost_events", "events")).drop(
        "events"
    )
