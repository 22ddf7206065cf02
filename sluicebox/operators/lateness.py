"""Late event detection for recorded batches, using actual or simulated watermarks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sluicebox.functions.clock import shift_timestamp
from sluicebox.operators.joins import broadcast_if_small
from sluicebox.session import materialize


def with_prior_max_event_time(events: DataFrame) -> DataFrame:
    """Add `newest_before`, the maximum event time across all prior batches (null for the first batch)."""
    # Aggregate first so the running maximum processes one row per batch instead of every event.
    batch_max_df = events.groupBy("batch_no").agg(F.max("timestamp").alias("newest"))
    prior_window = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    prior_max_df = batch_max_df.select(
        "batch_no", F.max("newest").over(prior_window).alias("newest_before")
    )
    return events.join(broadcast_if_small(materialize(prior_max_df)), "batch_no")


def is_behind_watermark(watermark: Column) -> Column:
    """Check whether the event time is at or before `watermark`. False if the watermark is null."""
    return (col("timestamp") <= watermark).eqNullSafe(True)


def is_late_for_delay(delay: timedelta) -> Column:
    """Check whether a watermark with this delay would drop the event. Requires `with_prior_max_event_time`."""
    return is_behind_watermark(shift_timestamp("newest_before", -delay))
