"""Projection helpers for columns that are expensive to compute."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns, blocking predicate pushdown so downstream filters do not recompute them.

    The optimizer pushes a filter below a projection by inlining the projected expressions, once per
    reference. It cannot push a filter on a generator's output below that generator.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *other_columns, inline(array(struct(*columns)))
    )
