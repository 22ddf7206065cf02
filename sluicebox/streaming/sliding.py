"""Exact event and distinct user counts over sliding windows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from sluicebox.functions.clock import HOUR, period_number, period_start
from sluicebox.functions.predicates import has_user
from sluicebox.model import GOLD_SCHEMA, WINDOW, build_schema
from sluicebox.operators.dedup import BATCH_RANKING_CONF, deduplicate_stream
from sluicebox.sources.layers import with_gold_partition
from sluicebox.sources.table import Table
from sluicebox.streaming.runner import Run
from sluicebox.streaming.upserts import start_running_totals

SLIDING_SCHEMA = build_schema(GOLD_SCHEMA, user_count=LongType())


def start_sliding_counts(
    events: DataFrame,
    table: Table,
    run: Run,
    length: timedelta = HOUR,
    step: timedelta = WINDOW,
) -> StreamingQuery:
    """Maintain event and distinct user counts per event type in windows of `length` that slide by `step`.

    Streaming has no exact distinct count, and collecting each window's users into one row would grow
    without bound. Instead, the state tracks which windows a user is already counted in, and each batch
    adds its events and first-seen users to the totals in a `gold_table`.
    """
    if length % step:
        raise ValueError(f"a window of {length} is no whole number of steps of {step}")
    steps_per_window = length // step

    # Windows are indexed by their first step, so an event falls in windows `earliest` through `latest`.
    latest_window = period_number("timestamp", step)
    window_ranges = events.select(
        "event_type",
        "user_id",
        (latest_window - (steps_per_window - 1)).alias("earliest"),
        latest_window.alias("latest"),
    )
    event_ranges = window_ranges.select(
        "event_type", "earliest", "latest", lit(False).alias("is_user")
    )

    def compute_increments(batch_df: DataFrame) -> DataFrame:
        range_counts = batch_df.groupBy("event_type", "earliest", "latest").agg(
            count_if(~col("is_user")).alias("event_count"),
            count_if("is_user").alias("user_count"),
        )
        window_counts = (
            range_counts.withColumn("window", explode(sequence("earliest", "latest")))
            .groupBy("window", "event_type")
            .agg(
                F.sum("event_count").alias("event_count"),
                F.sum("user_count").alias("user_count"),
            )
        )
        window_bounds = {
            "window_start": period_start(col("window"), step),
            "window_end": period_start(col("window") + steps_per_window, step),
        }
        return with_gold_partition(
            window_counts.withColumns(window_bounds).drop("window")
        )

    events_and_new_users = event_ranges.unionByName(
        _get_new_window_users(window_ranges)
    )
    return start_running_totals(
        events_and_new_users,
        compute_increments,
        table,
        ["event_count", "user_count"],
        run,
        BATCH_RANKING_CONF,
    )


def _get_new_window_users(window_ranges: DataFrame) -> DataFrame:
    """Return one row per (window, event type, user) combination first seen in the micro-batch."""
    window_index = explode(sequence("earliest", "latest")).alias("earliest")
    window_users = window_ranges.filter(has_user()).select(
        "event_type", "user_id", window_index
    )
    new_window_users = deduplicate_stream(
        window_users, window_users.columns, order=["user_id"]
    )
    return new_window_users.select(
        "event_type",
        "earliest",
        col("earliest").alias("latest"),
        lit(True).alias("is_user"),
    )
