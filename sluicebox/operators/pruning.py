"""Partition pruning: restrict a large table to the partitions a batch can affect."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

MAX_LISTED_PARTITIONS = 2_000


@dataclass(frozen=True)
class Footprint:
    """Total and per-partition row counts for a batch.

    The collected partition values form a filter that prunes entire directories. If there are too many to
    collect (e.g. faulty clocks produce many distinct dates), an equivalent join is used instead.
    """

    rows: DataFrame
    column: str
    row_count: int
    sizes: dict[str | None, int] | None
    greatest: int | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, column: str, measure: Column | None = None
    ) -> "Footprint":
        """Count rows per partition and, in the same pass, set `greatest` to the maximum of the integer `measure`."""
        aggregates = count("*"), F.max(lit(measure).cast("long"))
        stats_df = (
            rows.groupBy(column)
            .agg(*aggregates)
            .withColumn(column, col(column).cast("string"))
        )
        partition_stats = stats_df.take(MAX_LISTED_PARTITIONS + 1)
        if len(partition_stats) > MAX_LISTED_PARTITIONS:
            row_count, max_measure = rows.agg(*aggregates).first()
            return cls(rows, column, row_count, None, max_measure)
        sizes = {value: size for value, size, _ in partition_stats}
        max_measure = max(
            (maximum for _, _, maximum in partition_stats if maximum is not None),
            default=None,
        )
        return cls(rows, column, sum(sizes.values()), sizes, max_measure)

    @property
    def values(self) -> list[str | None] | None:
        """The partition values as strings, or None if there are too many to collect."""
        return None if self.sizes is None else list(self.sizes)

    def only(self, values: Iterable[str | None]) -> "Footprint":
        """Return a footprint for a subset of the collected partition values."""
        sizes = {value: self.sizes[value] for value in values}
        return Footprint(self.rows, self.column, sum(sizes.values()), sizes)

    def restrict(self, target_df: DataFrame) -> DataFrame:
        """Return the target rows in the batch's partitions."""
        if self.values is None:
            return self._joined(target_df, "left_semi")
        return target_df.filter(self._is_listed())

    def exclude(self, target_df: DataFrame) -> DataFrame:
        """Return the target rows outside the batch's partitions."""
        if self.values is None:
            return self._joined(target_df, "left_anti")
        return target_df.filter(~self._is_listed().eqNullSafe(True))

    def _is_listed(self) -> Column:
        column = col(self.column)
        data_type = self.rows.schema[self.column].dataType.simpleString()
        is_listed = column.isin(
            [lit(value).cast(data_type) for value in self.values if value is not None]
        )
        return is_listed | column.isNull() if None in self.values else is_listed

    def _joined(self, target_df: DataFrame, how: str) -> DataFrame:
        partitions_df = self.rows.select(col(self.column).alias("_reached")).distinct()
        return target_df.join(
            partitions_df, col(self.column).eqNullSafe(col("_reached")), how
        )
