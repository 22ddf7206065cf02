"""Streaming event deduplication, with unbounded or watermark-bounded state."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from sluicebox.functions.clock import to_micros, shift_timestamp
from sluicebox.model import ARRIVAL_ORDER, EVENT_KEY, WATERMARK_DELAY
from sluicebox.operators.dedup import (
    BATCH_RANKING_CONF,
    deduplicate_stream,
    first_per_key,
    with_selected_flag,
)
from sluicebox.operators.joins import find_unmatched_rows
from sluicebox.operators.lateness import is_behind_watermark
from sluicebox.operators.pruning import Footprint
from sluicebox.session import cached
from sluicebox.sources.table import BatchId, Table
from sluicebox.streaming.notes import CheckpointMetadataStore
from sluicebox.streaming.runner import BatchWriter, Run, start_foreach_batch
from sluicebox.streaming.watermarks import running_watermark, track_watermark

STATUS_COLUMN = "status"
ROW_HASH_COLUMN = "_origin"
_IS_FIRST_COLUMN = "_is_first"


class DedupBatch(NamedTuple):
    """The result of deduplicating one micro-batch with a watermark.

    arrived: all input rows. `status` is null for deduplication candidates and otherwise holds the rejection reason.
    firsts: the first candidate for each new ID. Its raw `value` may be omitted, both here and in `arrived`.
    others: the rows of `arrived` excluding `firsts`.
    dates: the event dates of all candidates, and therefore of `firsts`, if computed.
    """

    arrived: DataFrame
    firsts: DataFrame
    others: DataFrame
    watermark: Column
    dates: Footprint | None = None


DedupBatchWriter = Callable[[DedupBatch, BatchId], None]


def with_row_hash(events: DataFrame) -> DataFrame:
    """Add `ROW_HASH_COLUMN`, a hash of the row and its Spark partition ID.

    Together with the ordering columns, it identifies a row without comparing every column. The partition ID acts
    as a salt that reduces skew from heavily duplicated rows.
    """
    return events.withColumn(
        ROW_HASH_COLUMN, xxhash64(*events.columns, spark_partition_id())
    )


def repartition_by_row_hash(df: DataFrame, run: Run) -> DataFrame:
    """Repartition by `ROW_HASH_COLUMN` into twice the state partition count, as each row may gain a marker row."""
    num_partitions = run.state_partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.repartition(2 * num_partitions, ROW_HASH_COLUMN)


def start_dedup(
    events: DataFrame,
    write: BatchWriter,
    run: Run,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> StreamingQuery:
    """Pass each event ID to `write` once, in the batch where it first arrives. No rows are dropped as late."""
    return start_foreach_batch(
        deduplicate_stream(events, EVENT_KEY, order),
        write,
        run,
        settings=BATCH_RANKING_CONF,
    )


def start_timely_dedup(
    events: DataFrame,
    write: DedupBatchWriter,
    run: Run,
    order: Sequence[str] = ARRIVAL_ORDER,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Deduplicate on-time rows, keeping their IDs in state indefinitely.

    Rows that already have a `status` are excluded from deduplication and do not advance the watermark. If `write`
    uses `others`, partition the events with `repartition_by_row_hash`: first arrivals are then flagged in place,
    which avoids an `exceptAll`.
    """
    classified_df = _with_late_status(
        events, running_watermark(events.sparkSession, delay, run)
    )
    has_row_hash = ROW_HASH_COLUMN in events.columns
    if has_row_hash:
        flagged_df = _with_first_arrival_flag(classified_df, order, run)
    else:
        deduped_df = deduplicate_stream(
            _filter_dedup_candidates(classified_df), EVENT_KEY, order
        )
        flagged_df = classified_df.withColumn(_IS_FIRST_COLUMN, lit(False)).unionByName(
            deduped_df.withColumn(_IS_FIRST_COLUMN, lit(True))
        )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df) as cached_df:
            input_df = (
                cached_df
                if has_row_hash
                else cached_df.filter(~col(_IS_FIRST_COLUMN)).drop(_IS_FIRST_COLUMN)
            )
            new_df = cached_df.filter(_IS_FIRST_COLUMN).drop(_IS_FIRST_COLUMN)
            watermarks = track_watermark(
                _filter_dedup_candidates(input_df),
                delay,
                run,
                batch_id,
                by_date=has_row_hash,
            )
            write(
                DedupBatch(
                    input_df.drop(_IS_FIRST_COLUMN),
                    new_df,
                    _exclude_first_arrivals(input_df, new_df, order),
                    watermarks.current,
                    watermarks.dates,
                ),
                batch_id,
            )

    return start_foreach_batch(
        flagged_df, write_batch, run, settings=BATCH_RANKING_CONF
    )


def start_bounded_dedup(
    events: DataFrame,
    write: DedupBatchWriter,
    run: Run,
    order: Sequence[str] = ARRIVAL_ORDER,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Like `start_timely_dedup`, but expire an ID once the watermark is `delay` past its first row.

    State size then scales with the event rate rather than the total event count. Each batch writes its new,
    unexpired IDs to a *slot* directory in the checkpoint, and a slot is reused once all its IDs have expired.
    `dropDuplicatesWithinWatermark` is similar, but evicts state one batch late unless the stream goes idle.
    """
    state_schema = events.select(*EVENT_KEY, "timestamp").schema

    def get_slot_table(slot_id: int | str) -> Table:
        return Table(f"{run.checkpoint}/remembered/{slot_id}", state_schema)

    def filter_unexpired(ids_df: DataFrame, watermark: Column) -> DataFrame:
        return ids_df.filter(~is_behind_watermark(shift_timestamp(watermark, -delay)))

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        spark = batch_df.sparkSession
        metadata_store = CheckpointMetadataStore(spark, run, "slots")
        max_micros_by_slot = metadata_store.before(batch_id.number) or {}
        with cached(batch_df) as cached_df:
            watermarks = track_watermark(
                _filter_dedup_candidates(cached_df), delay, run, batch_id, by_date=True
            )
            input_df = _with_late_status(cached_df, watermarks.current)
            candidates_df = _filter_dedup_candidates(
                input_df.drop("value")
                if ROW_HASH_COLUMN in input_df.columns
                else input_df
            )
            deduped_df = first_per_key(candidates_df, EVENT_KEY, order)
            if max_micros_by_slot:
                seen_ids_df = spark.read.schema(state_schema).parquet(
                    *(get_slot_table(slot_id).path for slot_id in max_micros_by_slot)
                )
                deduped_df = find_unmatched_rows(
                    deduped_df,
                    filter_unexpired(seen_ids_df, watermarks.current),
                    EVENT_KEY,
                    nulls_match=True,
                )
            free_slot_id = next(
                slot_id
                for slot_id in map(str, count())
                if slot_id not in max_micros_by_slot
            )
            with cached(deduped_df) as new_df:
                # Retries do not read the free slot. Write it first to populate the cache before branches race to do so.
                get_slot_table(free_slot_id).overwrite(
                    filter_unexpired(new_df, watermarks.following)
                )
                write(
                    DedupBatch(
                        input_df,
                        new_df,
                        _exclude_first_arrivals(input_df, new_df, order),
                        watermarks.current,
                        watermarks.dates,
                    ),
                    batch_id,
                )

        max_micros = watermarks.newest_micros or 0
        active_slots = {
            slot_id: micros
            for slot_id, micros in max_micros_by_slot.items()
            if micros > max_micros - 2 * to_micros(delay)
        }
        metadata_store.write(
            batch_id.number, {**active_slots, free_slot_id: max_micros}
        )

    return start_foreach_batch(events, write_batch, run)


def _with_late_status(events: DataFrame, watermark: Column) -> DataFrame:
    existing_status = (
        col(STATUS_COLUMN) if STATUS_COLUMN in events.columns else lit(None)
    )
    return events.withColumn(
        STATUS_COLUMN,
        coalesce(existing_status, when(is_behind_watermark(watermark), "late")),
    )


def _with_first_arrival_flag(
    classified_df: DataFrame, order: Sequence[str], run: Run
) -> DataFrame:
    """Replace a stream's `ROW_HASH_COLUMN` with `_IS_FIRST_COLUMN` and null out the raw `value` of first arrivals."""
    deduped_df = deduplicate_stream(
        _filter_dedup_candidates(classified_df).select(
            *EVENT_KEY, *order, ROW_HASH_COLUMN
        ),
        EVENT_KEY,
        order,
    )
    # Co-partition the marker rows with the input to avoid shuffling the input again.
    flagged_df = with_selected_flag(
        classified_df,
        repartition_by_row_hash(deduped_df, run),
        [ROW_HASH_COLUMN, *order],
        _IS_FIRST_COLUMN,
    )
    # A self-join misses the micro-batch cache if the sort column is still present.
    flagged_df = flagged_df.drop(ROW_HASH_COLUMN)
    if "value" not in flagged_df.columns:
        return flagged_df
    return flagged_df.withColumn("value", when(~col(_IS_FIRST_COLUMN), col("value")))


def _exclude_first_arrivals(
    input_df: DataFrame, first_arrivals_df: DataFrame, order: Sequence[str]
) -> DataFrame:
    if _IS_FIRST_COLUMN in input_df.columns:
        return input_df.filter(~col(_IS_FIRST_COLUMN)).drop(_IS_FIRST_COLUMN)
    if ROW_HASH_COLUMN not in input_df.columns:
        return input_df.exceptAll(first_arrivals_df)
    return (
        with_selected_flag(
            input_df, first_arrivals_df, [ROW_HASH_COLUMN, *order], _IS_FIRST_COLUMN
        )
        .filter(~col(_IS_FIRST_COLUMN))
        .drop(_IS_FIRST_COLUMN)
    )


def _filter_dedup_candidates(events: DataFrame) -> DataFrame:
    return (
        events.filter(col(STATUS_COLUMN).isNull())
        if STATUS_COLUMN in events.columns
        else events
    )
