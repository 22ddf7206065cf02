"""Streaming upserts into keyed tables.

Overwriting a partition that was also read is not atomic in a plain directory: a failure mid-write would
lose its unchanged rows. Each batch therefore stages its new partitions in the checkpoint first. A retry finds
the completed staging data and only republishes it, which also prevents double counting.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluicebox.session import cached
from sluicebox.sinks.merge import merge_by_key, read_affected_partitions
from sluicebox.sources.files import Location
from sluicebox.sources.table import BatchId, Table
from sluicebox.sources.versions import VersionedTable
from sluicebox.streaming.runner import Run, start_foreach_batch


def start_upsert(
    changes: DataFrame, table: Table, keys: Sequence[str], run: Run
) -> StreamingQuery:
    """Upsert the changed rows of an update-mode stream after each batch."""
    table.create(changes.sparkSession)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if batch_id.number == 0 and table.is_blank(batch_df.sparkSession):
            table.replace_partitions(batch_df)
        else:
            _rewrite_partitions(
                batch_df,
                table,
                lambda existing_df, updates_df: merge_by_key(
                    existing_df, updates_df, keys
                ),
                run,
                batch_id,
            )

    return start_foreach_batch(
        changes.select(table.schema.names), write_batch, run, "update"
    )


def start_versioned_append(
    changes: DataFrame, table: VersionedTable, run: Run, compact_every: int
) -> StreamingQuery:
    """Append each batch's changed rows. Every `compact_every` batches, drop superseded rows from that batch's partitions."""
    table.stored.create(changes.sparkSession)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if (batch_id.number + 1) % compact_every:
            table.stored.append(batch_df)
        else:
            _rewrite_partitions(
                batch_df,
                table.stored,
                lambda existing_df, updates_df: table.current(
                    existing_df.unionByName(updates_df)
                ),
                run,
                batch_id,
            )

    return start_foreach_batch(
        changes.select(table.stored.schema.names), write_batch, run, "update"
    )


def start_running_totals(
    stream: DataFrame,
    compute_increments: Callable[[DataFrame], DataFrame],
    table: Table,
    measures: Sequence[str],
    run: Run,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Maintain running totals by adding each batch's increments to the `measures` of the existing rows.

    The table's other columns form the key. A new checkpoint counts from zero, so it requires a new table.
    """
    spark = stream.sparkSession
    if Location(spark, run.checkpoint).count() == 0 and not table.is_blank(spark):
        raise ValueError(
            f"{table.path} holds totals that the new checkpoint {run.checkpoint} would count again"
        )
    table.create(spark)
    keys = [name for name in table.schema.names if name not in measures]

    def merge_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(updates_df)
            .groupBy(*keys)
            .agg(*[F.sum(name).alias(name) for name in measures])
        )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if batch_id.number == 0:
            table.replace_partitions(compute_increments(batch_df))
        else:
            _rewrite_partitions(
                compute_increments(batch_df), table, merge_totals, run, batch_id
            )

    return start_foreach_batch(stream, write_batch, run, settings=settings)


def _rewrite_partitions(
    batch_df: DataFrame,
    table: Table,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    run: Run,
    batch_id: BatchId,
) -> None:
    spark = batch_df.sparkSession
    staging_table = Table(f"{run.checkpoint}/draft", table.schema)
    success_marker = Location(
        spark, f"{staging_table.path}/_finished_{batch_id.number}"
    )
    with cached(batch_df) as updates_df:
        existing_df = read_affected_partitions(updates_df, table)
        if not success_marker.exists():
            staging_table.overwrite(merge(existing_df, updates_df))
            success_marker.write_note("")
    table.replace_partitions(staging_table.read(spark))
