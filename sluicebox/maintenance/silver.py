"""Batch merge and repair jobs for the silver layer."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, unix_micros
from pyspark.sql.types import StructType

from sluicebox.functions import payload
from sluicebox.functions.clock import to_micros, utc_date
from sluicebox.model import (
    ARRIVAL_ORDER,
    EVENT_KEY,
    EVENT_SCHEMA,
    MESSAGE_ORDER,
    SILVER_KEY,
    build_schema,
)
from sluicebox.operators.dedup import cleanse, first_per_key, last_per_key
from sluicebox.operators.parsing import parse_messages, get_token, with_event_date
from sluicebox.operators.projection import with_pushdown_barrier
from sluicebox.operators.pruning import Footprint
from sluicebox.operators.quality import is_valid
from sluicebox.session import materialize
from sluicebox.sinks.merge import insert_if_absent, overwrite_partitions, upsert
from sluicebox.sources.layers import payload_schema
from sluicebox.sources.table import Table


def merge_arrivals(arrivals: DataFrame, silver: Table) -> None:
    """Insert the first valid arrival for each event id and date not already in silver."""
    events = with_event_date(arrivals.filter(is_valid()))
    insert_if_absent(
        first_per_key(events, SILVER_KEY, ARRIVAL_ORDER), silver, SILVER_KEY
    )


def merge_unless_matched(
    arrivals: DataFrame, silver: Table, condition: Column | str
) -> None:
    """Insert the first valid arrival for each event id, unless an existing row with that id matches `condition`.

    In the condition, the arrival is aliased as `source` and the existing row as `target`.
    """
    first_arrivals = first_per_key(
        arrivals.filter(is_valid()), EVENT_KEY, ARRIVAL_ORDER
    )
    insert_if_absent(with_event_date(first_arrivals), silver, EVENT_KEY, condition)


def times_within(tolerance: timedelta) -> Column:
    """Build a merge condition matching retries whose new timestamp is within `tolerance`, even across dates."""
    return F.abs(
        unix_micros("source.timestamp") - unix_micros("target.timestamp")
    ) <= to_micros(tolerance)


def apply_corrections(arrivals: DataFrame, silver: Table) -> None:
    """Upsert the latest valid arrival for each event id and date into silver.

    The entire row is replaced, so columns missing from the arrivals become null. This rewrites partitions, so any
    stream reading from silver must be rebuilt afterwards.
    """
    events = with_event_date(arrivals.filter(is_valid()))
    upsert(
        last_per_key(events, SILVER_KEY, ARRIVAL_ORDER).to(silver.schema),
        silver,
        SILVER_KEY,
    )


def merge_with_schema_evolution(
    messages: DataFrame, silver: Table, added_fields: StructType
) -> Table:
    """Merge messages into silver with additional payload fields, and return the table with its evolved schema.

    Existing files are not rewritten; their rows read as null in the added columns.
    """
    conflicts = {name.lower() for name in added_fields.names} & {
        name.lower() for name in silver.schema.names
    }
    if conflicts:
        raise ValueError(f"{silver.path} already has the columns {sorted(conflicts)}")
    evolved_table = replace(silver, schema=build_schema(silver.schema, added_fields))
    insert_if_absent(
        cleanse(messages, payload_schema(evolved_table)), evolved_table, SILVER_KEY
    )
    return evolved_table


def backfill(
    messages: DataFrame, silver: Table, first_date: date | None = None
) -> None:
    """Rebuild silver starting at `first_date`, which defaults to the UTC date of the oldest message.

    Rows in that range that the messages do not reproduce are deleted. The result does not depend on the previous
    partition contents, so a failed run can simply be retried. Any stream reading from silver must be rebuilt
    afterwards.
    """
    first_date = first_date or messages.agg(utc_date(F.min("timestamp"))).first()[0]
    if first_date is not None:
        rebuilt = cleanse(messages, payload_schema(silver))
        overwrite_partitions(
            rebuilt, silver, lambda df: df.filter(col("event_date") >= first_date)
        )


def repartition_by_utc_date(spark: SparkSession, silver: Table) -> None:
    """Move misdated rows to their UTC date partition, dropping those whose id already has a correctly dated row there.

    Rows are copied before they are deleted, so an interrupted run loses no data. Any stream reading from
    silver must be rebuilt afterwards.
    """
    has_correct_date = col("event_date") == utc_date("timestamp")
    misdated = materialize(silver.read(spark).filter(~has_correct_date))
    corrected = with_event_date(misdated.withColumn("filed_under", col("event_date")))
    target_has_correct_date = col("target.event_date") == utc_date("target.timestamp")
    insert_if_absent(
        first_per_key(corrected, SILVER_KEY, ["filed_under"]),
        silver,
        SILVER_KEY,
        target_has_correct_date,
    )
    overwrite_partitions(
        silver.read(spark).filter(has_correct_date),
        silver,
        Footprint.of(misdated, "event_date").restrict,
    )


def recoverable_events(messages: DataFrame) -> DataFrame:
    """Return events found only in messages with a millisecond, fractional or quoted timestamp.

    Ids with any valid message are left to the regular silver job. For the rest, the first message with a
    parseable timestamp is used.
    """
    repair_columns = {
        "is_repaired": col("timestamp").isNull(),
        "timestamp": coalesce(
            "timestamp", payload.lenient_time(get_token("timestamp"))
        ),
    }
    parsed = with_pushdown_barrier(parse_messages(messages), repair_columns)
    # Valid messages sort first, so a single aggregation both excludes their ids and deduplicates the rest.
    order_by = ("is_repaired", *MESSAGE_ORDER)
    deduplicated = first_per_key(
        parsed.filter(is_valid()).select(*order_by, *EVENT_SCHEMA.names),
        EVENT_KEY,
        order_by,
    )
    return with_event_date(
        deduplicated.filter("is_repaired").select(EVENT_SCHEMA.names)
    )


def recover(messages: DataFrame, table: Table) -> None:
    """Insert the messages' `recoverable_events` into a table with the silver layout, skipping existing keys."""
    insert_if_absent(recoverable_events(messages), table, SILVER_KEY)
