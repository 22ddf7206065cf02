"""Bronze: store every message unchanged, so that any downstream layer can be rebuilt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, current_timestamp, lit, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, TimestampType

from sluicebox.functions.predicates import any_of
from sluicebox.model import MESSAGE_SCHEMA, MESSAGE_POSITION_COLUMNS, build_schema
from sluicebox.operators.joins import prefilter_by_source_keys, find_unmatched_rows
from sluicebox.sources.table import BatchId, Table
from sluicebox.streaming.runner import Run, start_append, start_foreach_batch

AUDITED_SCHEMA = build_schema(
    MESSAGE_SCHEMA, source_position=StringType(), ingested_at=TimestampType()
)

# Above this many topic partitions, offset ranges are shared to keep the scan predicate small.
_MAX_OFFSET_RANGES = 64


def start_ingest(messages: DataFrame, bronze: Table, run: Run) -> StreamingQuery:
    """Append every message to bronze exactly once. Nothing is parsed, filtered or deduplicated."""
    return start_append(messages, bronze, run)


def with_audit_columns(
    messages: DataFrame, ingested_at: Column | None = None
) -> DataFrame:
    """Add each message's source position and ingestion time, which defaults to the batch start time."""
    return messages.withColumns(
        {
            "source_position": concat_ws(":", *MESSAGE_POSITION_COLUMNS),
            "ingested_at": current_timestamp() if ingested_at is None else ingested_at,
        }
    )


def start_resume(messages: DataFrame, bronze: Table, run: Run) -> StreamingQuery:
    """Resume ingestion on a new checkpoint after checkpoint loss, skipping message positions already in bronze."""
    bronze.create(messages.sparkSession)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        offset_ranges = (
            batch_df.groupBy(pmod("partition", lit(_MAX_OFFSET_RANGES)))
            .agg(
                F.min("offset").alias("low"),
                F.max("offset").alias("high"),
                count("*").alias("size"),
            )
            .collect()
        )
        offset_filter = any_of(
            col("offset").between(row.low, row.high) for row in offset_ranges
        )
        existing_df = (
            bronze.read(batch_df.sparkSession)
            .filter(offset_filter)
            .select(*MESSAGE_POSITION_COLUMNS)
        )
        candidates_df = prefilter_by_source_keys(
            existing_df,
            batch_df,
            MESSAGE_POSITION_COLUMNS,
            sum(row.size for row in offset_ranges),
        ).distinct()
        bronze.append_once(
            find_unmatched_rows(batch_df, candidates_df, MESSAGE_POSITION_COLUMNS),
            batch_id,
        )

    return start_foreach_batch(messages, write_batch, run)
