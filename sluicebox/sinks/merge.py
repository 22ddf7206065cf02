"""Idempotent merges into a table. Each reads only the partitions that the source rows can affect."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from sluicebox.operators.joins import (
    MAX_BROADCAST_ROWS,
    prefilter_by_source_keys,
    find_unmatched_rows,
)
from sluicebox.operators.pruning import Footprint
from sluicebox.session import cached, materialize
from sluicebox.sources.table import Table

# Up to this count, full keys use less memory than the hashes that `prefilter_by_source_keys` may broadcast.
_SMALL_KEY_COUNT_THRESHOLD = MAX_BROADCAST_ROWS // 10


def insert_if_absent(
    source_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    condition: Column | str | None = None,
    nulls_match: bool = False,
    is_cached: bool = False,
    footprint: Footprint | None = None,
) -> None:
    """Append the source rows that match no existing row, creating the table if it does not exist.

    Existing rows are never updated and no file is rewritten, so a stream reading the table sees each row once.
    `source_df` should be unique by key. See `find_unmatched_rows` for the match semantics. Set `is_cached` if
    `source_df` is read directly from a cache, to avoid caching it twice. A precomputed `footprint` on the table's
    first partition column saves a scan of the source; it may cover a superset of the source rows.
    """
    spark = source_df.sparkSession
    if table.is_blank(spark):
        table.append(source_df)
        return
    cache_context = nullcontext if is_cached else cached
    with cache_context(source_df.select(table.schema.names)) as batch_df:
        if table.partition_by and table.partition_by[0] in keys:
            footprint = footprint or Footprint.of(batch_df, table.partition_by[0])
            target_df, row_count = (
                read_partitions(footprint, table),
                footprint.row_count,
            )
            overlap_df, overlap_count = _filter_to_existing_partitions(
                batch_df, footprint, table
            )
        else:
            target_df, row_count = table.read(spark), batch_df.count()
            overlap_df, overlap_count = batch_df, row_count
        if overlap_count:
            match_candidates_df = prefilter_by_source_keys(
                target_df, overlap_df, keys, overlap_count
            )
            if (
                keys
                and condition is None
                and overlap_count <= _SMALL_KEY_COUNT_THRESHOLD
            ):
                match_candidates_df = broadcast(
                    match_candidates_df.select(*keys).distinct()
                )
            table.append(
                find_unmatched_rows(
                    batch_df, match_candidates_df, keys, condition, nulls_match
                )
            )
        elif row_count:
            table.append(batch_df)


def upsert(source_df: DataFrame, table: Table, keys: Sequence[str]) -> None:
    """Replace the existing rows that match `source_df` by key, and insert the remaining source rows.

    `source_df` must be unique by key, and a key must determine its partition. Other partitions are unchanged.
    """
    if table.is_blank(source_df.sparkSession):
        table.append(source_df)
        return
    with cached(source_df.select(table.schema.names)) as batch_df:
        table.replace_partitions(
            merge_by_key(read_affected_partitions(batch_df, table), batch_df, keys)
        )


def read_affected_partitions(source_df: DataFrame, table: Table) -> DataFrame:
    """Read the table partitions whose partition values appear in `source_df`."""
    (partition_col,) = table.partition_by
    return read_partitions(Footprint.of(source_df, partition_col), table)


def read_partitions(footprint: Footprint, table: Table) -> DataFrame:
    """Read the partitions in `footprint`. When its values are known, files in other partitions are not listed."""
    spark = footprint.rows.sparkSession
    target_df = (
        table.read(spark)
        if footprint.values is None
        else table.read_partitions(spark, footprint.values)
    )
    return footprint.restrict(target_df)


def merge_by_key(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the union of `source_df` and the target rows whose keys are not in the source."""
    return find_unmatched_rows(
        target_df, source_df, keys, nulls_match=True
    ).unionByName(source_df)


def overwrite_partitions(
    source_df: DataFrame,
    table: Table,
    partition_filter: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite selected partitions of a date-partitioned table, emptying those that have no source rows.

    `partition_filter` restricts a DataFrame to the selected partitions. Other partitions are unchanged and
    their source rows are ignored. `source_df` may be derived from the table itself.
    """
    spark = source_df.sparkSession
    (partition_col,) = table.partition_by
    table.create(spark)

    def get_first_file_per_partition() -> DataFrame:
        files_df = partition_filter(
            table.read(spark).select(partition_col, "_metadata.file_path")
        )
        return files_df.groupBy(partition_col).agg(F.min("file_path"))

    original_files_df = materialize(get_first_file_per_partition())
    table.replace_partitions(partition_filter(source_df))
    # A partition that still has its original file received no rows, so it must be emptied explicitly.
    stale_partitions_df = original_files_df.intersect(
        get_first_file_per_partition()
    ).select(partition_col)
    table.empty_partitions(
        spark, (day for (day,) in stale_partitions_df.toLocalIterator())
    )


def _filter_to_existing_partitions(
    source_df: DataFrame, footprint: Footprint, table: Table
) -> tuple[DataFrame, int]:
    """Return the rows whose partition may already exist and an upper bound on their count. No other row can match."""
    if footprint.values is None:
        return source_df, footprint.row_count
    existing_footprint = footprint.only(
        table.occupied(source_df.sparkSession, footprint.values)
    )
    return existing_footprint.restrict(source_df), existing_footprint.row_count
