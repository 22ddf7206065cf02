"""Event-time watermark tracking.

A batch's watermark is the maximum event time across all earlier batches, minus a delay; a row at or before it is
late. Spark's built-in watermark closes windows, but is truncated to milliseconds and not accessible from a query.
Lateness is therefore checked against a microsecond-precision copy that `track_watermark` stores in the checkpoint.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, window

from sluicebox.functions.clock import to_interval_string, to_micros, shift_timestamp
from sluicebox.operators.lateness import is_behind_watermark
from sluicebox.operators.parsing import with_event_date
from sluicebox.operators.pruning import Footprint
from sluicebox.sources.files import Location
from sluicebox.sources.table import BatchId
from sluicebox.streaming.notes import CheckpointMetadataStore
from sluicebox.streaming.runner import Run

WATERMARK_TIME_COLUMN = "_clock"
_MAX_EVENT_TIME = "newest_event"

# Spark's watermark starts at the epoch and would drop initial rows from clients whose clock is unset. It is
# therefore set on a copy of the event time shifted 2,000 years ahead: progress reports show 4025 for 2025.
_WATERMARK_TIME_OFFSET = timedelta(days=730_485)


class Watermarks(NamedTuple):
    """The watermarks for the current and the next batch; each is null until a watermark exists."""

    current: Column
    following: Column
    newest_micros: int | None
    dates: Footprint | None


def with_shifted_watermark(events: DataFrame, delay: timedelta) -> DataFrame:
    """Add the shifted event time as `WATERMARK_TIME_COLUMN` and set Spark's watermark on it."""
    return events.withColumn(
        WATERMARK_TIME_COLUMN, shift_timestamp("timestamp", _WATERMARK_TIME_OFFSET)
    ).withWatermark(WATERMARK_TIME_COLUMN, to_interval_string(delay))


def to_event_time(shifted_time: Column | str) -> Column:
    """Convert a `WATERMARK_TIME_COLUMN` timestamp back to event time."""
    return shift_timestamp(shifted_time, -_WATERMARK_TIME_OFFSET)


def shifted_tumbling_window(length: timedelta) -> Column:
    """Return a tumbling window on `WATERMARK_TIME_COLUMN`, aligned to the epoch in event time."""
    return window(
        WATERMARK_TIME_COLUMN,
        to_interval_string(length),
        to_interval_string(length),
        to_interval_string(_WATERMARK_TIME_OFFSET % length),
    )


def track_watermark(
    events: DataFrame,
    delay: timedelta,
    run: Run,
    batch_id: BatchId,
    by_date: bool = False,
) -> Watermarks:
    """Update the checkpointed maximum event time, and return the watermarks before and after the batch.

    With `by_date`, the same pass collects the `dates` of the on-time events.
    """
    metadata_store = CheckpointMetadataStore(events.sparkSession, run, _MAX_EVENT_TIME)
    previous_max = metadata_store.before(batch_id.number)
    event_time = unix_micros("timestamp")
    current_watermark = _compute_watermark(lit(previous_max), delay)
    if by_date:
        dates = Footprint.of(
            with_event_date(events.filter(~is_behind_watermark(current_watermark))),
            "event_date",
            event_time,
        )
        batch_max = dates.greatest
    else:
        dates, batch_max = None, events.agg(F.max(event_time)).first()[0]
    updated_max = max(
        (micros for micros in (previous_max, batch_max) if micros is not None),
        default=None,
    )
    metadata_store.write(batch_id.number, updated_max)
    _write_max_event_time(events.sparkSession, run, updated_max)
    return Watermarks(
        current_watermark,
        _compute_watermark(lit(updated_max), delay),
        updated_max,
        dates,
    )


def running_watermark(spark: SparkSession, delay: timedelta, run: Run) -> Column:
    """Return a scalar subquery for each micro-batch's watermark, for use upstream of a job's stateful operators.

    Call this just before starting the job. The job's writer must call `track_watermark` for every batch.
    """
    max_event_micros = CheckpointMetadataStore(spark, run, _MAX_EVENT_TIME).before(
        run.next_batch(spark)
    )
    max_event_time_df = spark.read.text(
        _write_max_event_time(spark, run, max_event_micros)
    )
    return max_event_time_df.select(_compute_watermark(col("value"), delay)).scalar()


def _write_max_event_time(
    spark: SparkSession, run: Run, max_event_micros: int | None
) -> str:
    # Pad to a fixed width: Spark rereads a static file for each micro-batch, but caches its length.
    file = Location(spark, f"{run.checkpoint}/{_MAX_EVENT_TIME}/current")
    file.write_note(f"{max_event_micros!s:>20}")
    return file.path


def _compute_watermark(max_event_micros: Column, delay: timedelta) -> Column:
    return timestamp_micros(max_event_micros.try_cast("bigint") - to_micros(delay))
