"""Micro-batch progress metrics, written to the log and to a durable report table."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)
from pyspark.sql.types import IntegerType, LongType, TimestampType

from sluicebox.model import ARRIVAL_ORDER, WATERMARK_DELAY, build_schema
from sluicebox.operators.quality import is_valid
from sluicebox.sources.table import BatchId, Table
from sluicebox.streaming.dedup import STATUS_COLUMN, DedupBatch, start_timely_dedup
from sluicebox.streaming.runner import Run

_LOG = logging.getLogger(__name__)

REPORT_SCHEMA = build_schema(
    batch_no=IntegerType(),
    watermark=TimestampType(),
    input_rows=LongType(),
    invalid_rows=LongType(),
    late_rows=LongType(),
    duplicate_rows=LongType(),
    emitted_rows=LongType(),
)


class ProgressLogger(StreamingQueryListener):
    """Logs metrics for each micro-batch, including late rows that Spark would otherwise drop silently."""

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        _LOG.info("%s started as query %s", event.name, event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        late_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        log_args = (
            progress.name,
            progress.batchId,
            progress.numInputRows,
            late_count,
            progress.batchDuration,
        )
        _LOG.info("%s batch %d: %d rows read, %d dropped as late, %d ms", *log_args)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        _LOG.info("query %s %s", event.id, "failed" if event.exception else "stopped")


def start_batch_report(
    events: DataFrame, report_table: Table, run: Run, delay: timedelta = WATERMARK_DELAY
) -> StreamingQuery:
    """Append one row per `batch_no` with its invalid, late, duplicate and emitted row counts.

    Spark's progress events have similar metrics, but are lost in a crash. These metrics come from the same
    deduplication operator that silver uses, and are written exactly once per batch.
    """

    def write_batch(dedup_batch: DedupBatch, batch_id: BatchId) -> None:
        combined_df = dedup_batch.arrived.unionByName(
            dedup_batch.firsts.withColumn(STATUS_COLUMN, lit("emitted"))
        )
        invalid_count, late_count, emitted_count = (
            count_if(col(STATUS_COLUMN) == status)
            for status in ("invalid", "late", "emitted")
        )
        counts = combined_df.groupBy("batch_no").agg(
            (count("*") - emitted_count).alias("input_rows"),
            invalid_count.alias("invalid_rows"),
            late_count.alias("late_rows"),
            (count_if(col(STATUS_COLUMN).isNull()) - emitted_count).alias(
                "duplicate_rows"
            ),
            emitted_count.alias("emitted_rows"),
        )
        report_table.append_once(
            counts.withColumn("watermark", dedup_batch.watermark), batch_id
        )

    report_table.create(events.sparkSession)
    classified_df = events.select(
        *ARRIVAL_ORDER,
        "event_id",
        "timestamp",
        when(~is_valid(), "invalid").alias(STATUS_COLUMN)
    )
    return start_timely_dedup(classified_df, write_batch, run, ARRIVAL_ORDER, delay)
