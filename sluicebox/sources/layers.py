"""Table definitions for the bronze, silver and gold layers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StructType

from sluicebox.functions.clock import utc_date
from sluicebox.model import (
    QUARANTINE_SCHEMA,
    GOLD_SCHEMA,
    MESSAGE_SCHEMA,
    MESSAGE_POSITION_COLUMNS,
    SILVER_SCHEMA,
    build_schema,
)
from sluicebox.sources.table import Table, open_table

GOLD_PARTITION = "window_date"


def bronze_table(
    path: str, format: str = "parquet", schema: StructType = MESSAGE_SCHEMA
) -> Table:
    """Return the table of raw, unmodified messages."""
    return open_table(path, schema, format=format)


def silver_table(
    path: str, format: str = "parquet", schema: StructType = SILVER_SCHEMA
) -> Table:
    """Return the table of cleansed events, partitioned by date so that a merge reads only the affected dates."""
    return open_table(path, schema, ["event_date"], format)


def payload_schema(silver: Table) -> StructType:
    """Return a silver table's payload fields, excluding the event date and any message position columns."""
    return StructType(
        [
            field
            for field in silver.schema
            if field.name not in ("event_date", *MESSAGE_POSITION_COLUMNS)
        ]
    )


def quarantine_table(path: str, format: str = "parquet") -> Table:
    """Return the table of messages rejected by a silver job with a `WatermarkGuard`."""
    return open_table(path, QUARANTINE_SCHEMA, format=format)


def gold_table(
    path: str, format: str = "parquet", schema: StructType = GOLD_SCHEMA
) -> Table:
    """Return the table of window counts, partitioned by date so that a batch rewrites only the affected dates."""
    return open_table(
        path,
        build_schema(schema, **{GOLD_PARTITION: DateType()}),
        [GOLD_PARTITION],
        format,
    )


def count_log_table(path: str, format: str = "parquet") -> Table:
    """Return an append-only table of window counts."""
    return open_table(path, GOLD_SCHEMA, format=format)


def with_gold_partition(counts: DataFrame) -> DataFrame:
    """Add the `gold_table` partition column to window counts."""
    return counts.withColumn(GOLD_PARTITION, utc_date("window_start"))


@dataclass(frozen=True)
class Lakehouse:
    """The three medallion layers and their checkpoints under one root directory."""

    root: str
    format: str = "parquet"

    @property
    def bronze(self) -> Table:
        return bronze_table(f"{self.root}/bronze", self.format)

    @property
    def silver(self) -> Table:
        return silver_table(f"{self.root}/silver", self.format)

    @property
    def gold(self) -> Table:
        return gold_table(f"{self.root}/gold", self.format)

    @property
    def aside(self) -> Table:
        return quarantine_table(f"{self.root}/aside", self.format)

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/checkpoints"
