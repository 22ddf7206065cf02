"""Gold: event counts per time window and event type, as current totals, final counts, change logs or snapshots.

Without a watermark, every event is counted however late it arrives, and state holds one row per window and type.
With a watermark, closed windows are evicted from state and late rows for them are dropped.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from sluicebox.model import (
    CLOCK_SKEW_TOLERANCE,
    GOLD_KEY,
    GOLD_SCHEMA,
    WATERMARK_DELAY,
    WINDOW,
    build_schema,
)
from sluicebox.operators.quality import is_future_event, is_valid
from sluicebox.operators.windows import count_by_window
from sluicebox.session import cached
from sluicebox.sources.layers import with_gold_partition
from sluicebox.sources.table import BatchId, Table, open_table
from sluicebox.streaming.runner import Run, start_append, start_foreach_batch
from sluicebox.streaming.upserts import start_running_totals, start_upsert
from sluicebox.streaming.watermarks import (
    shifted_tumbling_window,
    to_event_time,
    with_shifted_watermark,
)


def snapshot_table(path: str, format: str = "parquet") -> Table:
    """Return the table of full window count snapshots, partitioned by batch so that each can be read on its own."""
    return open_table(
        path,
        build_schema(build_schema(batch_no=IntegerType()), GOLD_SCHEMA),
        ["batch_no"],
        format,
    )


def read_counts_as_of(
    spark: SparkSession, log_table: Table, batch_no: int
) -> DataFrame:
    """Read the latest snapshot at or before `batch_no` from a `snapshot_table`, if any, without scanning the others."""
    latest_batch = sorted(
        number
        for number in map(int, log_table.partition_values(spark))
        if number <= batch_no
    )[-1:]
    return log_table.read_partitions(spark, list(map(str, latest_batch))).filter(
        col("batch_no").isin(latest_batch)
    )


def split_future_events(
    events: DataFrame, tolerance: timedelta = CLOCK_SKEW_TOLERANCE
) -> tuple[DataFrame, DataFrame]:
    """Split a table's events into those with plausible timestamps and those that are future-dated.

    Future-dated events exceed their file's modification time plus `tolerance` and must not advance a watermark.
    """
    is_future = is_future_event(tolerance, "_metadata.file_modification_time")
    return events.filter(~is_future), events.filter(is_future)


def watermarked_counts(
    events: DataFrame, length: timedelta, delay: timedelta, **extras: Column
) -> DataFrame:
    """Like `count_by_window`, but for a stream whose windows close when the watermark reaches their end."""
    aggregates = [
        count("*").alias("event_count"),
        *[column.alias(name) for name, column in extras.items()],
    ]
    counts = (
        with_shifted_watermark(events, delay)
        .groupBy(shifted_tumbling_window(length), "event_type")
        .agg(*aggregates)
    )
    return counts.select(
        to_event_time("window.start").alias("window_start"),
        to_event_time("window.end").alias("window_end"),
        "event_type",
        "event_count",
        *extras,
    )


def start_counts(
    events: DataFrame,
    gold: Table,
    run: Run,
    length: timedelta = WINDOW,
    delay: timedelta | None = None,
    **extras: Column,
) -> StreamingQuery:
    """Upsert each batch's changed counts into a `gold_table`, keeping one current row per window and event type."""
    if delay is None:
        counts = count_by_window(events, length, **extras)
    else:
        counts = watermarked_counts(events, length, delay, **extras)
    return start_upsert(
        with_gold_partition(counts), gold, GOLD_KEY, replace(run, idle_batches=False)
    )


def start_stateless_counts(
    events: DataFrame, gold: Table, run: Run, length: timedelta = WINDOW
) -> StreamingQuery:
    """Like `start_counts`, but add each batch's counts to the stored totals, without state or a watermark."""

    def compute_increments(batch_df: DataFrame) -> DataFrame:
        return with_gold_partition(count_by_window(batch_df, length))

    return start_running_totals(
        events.select("timestamp", "event_type"),
        compute_increments,
        gold,
        ["event_count"],
        run,
    )


def start_finalized_counts(
    events: DataFrame,
    table: Table,
    run: Run,
    length: timedelta = WINDOW,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append each window's final counts once, when the watermark closes it."""
    return start_append(watermarked_counts(events, length, delay), table, run)


def start_change_log(
    events: DataFrame, log_table: Table, run: Run, length: timedelta = WINDOW
) -> StreamingQuery:
    """Append every updated count. Files are never overwritten, so `get_current_counts` is safe during writes."""
    return start_append(count_by_window(events, length), log_table, run, "update")


def start_snapshot_log(
    events: DataFrame, log_table: Table, run: Run, length: timedelta = WINDOW
) -> StreamingQuery:
    """Append a full snapshot of the counts to a `snapshot_table` after each batch. Invalid events are not counted.

    Snapshots use the highest `batch_no` so far if the events have that column, and the micro-batch number otherwise.
    """
    log_table.create(events.sparkSession)
    has_batch_no = "batch_no" in events.columns
    # Group invalid rows under a null window, so a batch with only invalid rows still has a batch number.
    masked_df = events.withColumns(
        {name: when(is_valid(), events[name]) for name in ("timestamp", "event_type")}
    )
    counts = count_by_window(
        masked_df, length, **({"batch_no": F.max("batch_no")} if has_batch_no else {})
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df) as cached_df:
            batch_no = (
                cached_df.agg(F.max("batch_no")).first()[0]
                if has_batch_no
                else batch_id.number
            )
            snapshot_df = cached_df.filter(col("window_start").isNotNull())
            log_table.append_once(
                snapshot_df.withColumn("batch_no", lit(batch_no).cast("int")), batch_id
            )

    return start_foreach_batch(counts, write_batch, run, "complete")
