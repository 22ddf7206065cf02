"""Maintenance jobs for the bronze layer."""

from pyspark.sql import SparkSession
from pyspark.sql.types import DateType

from sluicebox.functions.clock import utc_date
from sluicebox.model import MESSAGE_POSITION_COLUMNS, build_schema
from sluicebox.sources.files import Location
from sluicebox.sources.table import Table, open_table


def compact(spark: SparkSession, bronze: Table, destination: str) -> Table:
    """Write and return a compacted copy of bronze, deduplicated by Kafka position and partitioned by `message_date`.

    The source table is not modified, so readers can switch over once the copy is complete.
    """
    if Location(spark, destination).overlaps(Location(spark, bronze.path)):
        raise ValueError(f"the compacted table must lie apart from {bronze.path}")
    schema = bronze.schema
    if "message_date" not in schema.names:
        schema = build_schema(schema, message_date=DateType())
    compacted = open_table(destination, schema, ["message_date"], bronze.format)
    messages = bronze.read(spark).dropDuplicates(list(MESSAGE_POSITION_COLUMNS))
    compacted.replace_partitions(
        messages.withColumn("message_date", utc_date("timestamp"))
    )
    return compacted
