"""Conditional routing of rows to one of two tables."""

from pyspark.sql import Column, DataFrame

from sluicebox.session import cached
from sluicebox.sources.table import BatchId, Table


def route_rows(
    df: DataFrame,
    condition: Column,
    passed_table: Table,
    failed_table: Table,
    batch_id: BatchId,
) -> None:
    """Append each row to exactly one of two tables based on `condition`, projected to that table's schema.

    A null condition counts as failed. If the write is interrupted, retrying the same batch completes it.
    """
    condition = condition.eqNullSafe(True)
    with cached(df) as cached_df:
        passed_table.append_once(cached_df.filter(condition), batch_id)
        failed_table.append_once(cached_df.filter(~condition), batch_id)
