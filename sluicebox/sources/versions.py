"""Append-only, merge-on-read tables for updates that span too many partitions to rewrite."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sluicebox.operators.dedup import first_per_key, last_per_key
from sluicebox.sources.table import Table


@dataclass(frozen=True)
class VersionedTable:
    """A table whose current row for each key has the highest `version`, or the lowest if `versions_fall` is set.

    Rows are deduplicated on read, so retried batches need no special handling.
    """

    stored: Table
    keys: tuple[str, ...]
    version: str
    versions_fall: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row for each key."""
        return self.current(self.stored.read(spark))

    def current(self, df: DataFrame) -> DataFrame:
        return (first_per_key if self.versions_fall else last_per_key)(
            df, self.keys, [self.version]
        )
