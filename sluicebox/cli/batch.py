"""Commands that run one-off batch jobs."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sluicebox.cli.options import (
    BRONZE_SOURCE,
    FIELDS,
    FORMAT,
    SILVER_SOURCE,
    TABLE,
    TOPIC_HELP,
    TOPIC_NAME,
    WINDOW_LENGTH,
    Option,
    command,
    path_option,
    choice_option,
    open_silver,
    open_topic,
)
from sluicebox.maintenance import bronze, gold, silver
from sluicebox.maintenance.reports import BRONZE_REPORTS, SILVER_REPORTS
from sluicebox.model import (
    EVENT_SCHEMA,
    GOLD_HISTORY_SCHEMA,
    GOLD_SCHEMA,
    select_event_fields,
)
from sluicebox.operators import parsing
from sluicebox.plans.catalogue import PLANS
from sluicebox.sources import topic
from sluicebox.sources.layers import (
    bronze_table,
    count_log_table,
    gold_table,
    silver_table,
)
from sluicebox.sources.table import open_table
from sluicebox.streaming.gold import read_counts_as_of, snapshot_table

_ROWS = Option(
    "--rows", type=int, default=20, help="how many rows to print (default: %(default)s)"
)


@command(
    path_option("--source", "a table of events"),
    path_option("--destination", TOPIC_HELP),
    TOPIC_NAME,
    FORMAT,
)
def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish each row of an events table to a topic as a JSON message."""
    events = open_table(options.source, EVENT_SCHEMA, format=options.format).read(spark)
    topic.publish(events, open_topic(options.destination, options.topic))


@command(BRONZE_SOURCE, _ROWS, FORMAT)
def preview(spark: SparkSession, options: Namespace) -> None:
    """Print the oldest bronze messages as text."""
    parsing.preview_messages(_read_bronze(spark, options), options.rows).show(
        options.rows, truncate=False
    )


@command(path_option("--source", "a log of window counts"), TABLE, FORMAT)
def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Overwrite a reporting table with the current count per window and event type from a count log."""
    reporting_table = open_table(options.table, GOLD_SCHEMA, format=options.format)
    gold.publish_current_counts(
        spark, count_log_table(options.source, options.format), reporting_table
    )


@command(path_option("--source", "a log of unnumbered snapshots"), TABLE, FORMAT)
def history(spark: SparkSession, options: Namespace) -> None:
    """Overwrite a history table with a log's distinct counts and the snapshots each appeared in."""
    table = open_table(options.table, GOLD_HISTORY_SCHEMA, format=options.format)
    gold.publish_count_history(
        spark, count_log_table(options.source, options.format), table
    )


@command(
    Option("batch", type=int, help="the batch's number"),
    path_option("--source", "a snapshot log"),
    _ROWS,
    FORMAT,
)
def as_of(spark: SparkSession, options: Namespace) -> None:
    """Print counts for the most recent windows as of a given batch."""
    counts = read_counts_as_of(
        spark, snapshot_table(options.source, options.format), options.batch
    )
    counts.orderBy("window_start", "event_type", ascending=False).show(
        options.rows, truncate=False
    )


@command(BRONZE_SOURCE, TABLE, FORMAT)
def compact(spark: SparkSession, options: Namespace) -> None:
    """Write a compacted, deduplicated copy of bronze, partitioned by date."""
    bronze.compact(
        spark,
        bronze_table(options.source, options.format).with_stored_columns(spark),
        options.table,
    )


@command(
    BRONZE_SOURCE,
    TABLE,
    Option(
        "--from-date",
        type=date.fromisoformat,
        metavar="DATE",
        help="default: that of the oldest message",
    ),
    FIELDS,
    FORMAT,
)
def backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild silver partitions from bronze, starting at a given date."""
    silver.backfill(
        _read_bronze(spark, options),
        open_silver(options).with_stored_columns(spark),
        options.from_date,
    )


@command(BRONZE_SOURCE, TABLE, FORMAT)
def recover(spark: SparkSession, options: Namespace) -> None:
    """Recover events into silver that exist in bronze only with an incorrectly encoded timestamp."""
    silver.recover(
        _read_bronze(spark, options), silver_table(options.table, options.format)
    )


@command(TABLE, FORMAT)
def redate(spark: SparkSession, options: Namespace) -> None:
    """Move silver rows partitioned by local date to their UTC date partition."""
    silver.repartition_by_utc_date(
        spark, silver_table(options.table, options.format).with_stored_columns(spark)
    )


@command(SILVER_SOURCE, TABLE, WINDOW_LENGTH, FORMAT)
def recount(spark: SparkSession, options: Namespace) -> None:
    """Recompute counts from silver and merge them into gold, preserving windows no longer in silver."""
    gold.recompute_counts(
        _read_silver(spark, options),
        gold_table(options.table, options.format),
        options.window,
    )


@command(
    path_option("--users", "a table with the column user_id"),
    path_option("--silver", "the silver table"),
    path_option("--gold", "the gold table"),
    WINDOW_LENGTH,
    FORMAT,
)
def retract(spark: SparkSession, options: Namespace) -> None:
    """Delete the given users' events from silver and remove them from the gold counts."""
    users = open_table(
        options.users, select_event_fields("user_id"), format=options.format
    ).read(spark)
    events_table = silver_table(options.silver, options.format).with_stored_columns(
        spark
    )
    gold.retract_users(
        users, events_table, gold_table(options.gold, options.format), options.window
    )


@command(choice_option(SILVER_REPORTS), SILVER_SOURCE, TABLE, FORMAT)
def report(spark: SparkSession, options: Namespace) -> None:
    """Rebuild a reporting table from silver."""
    SILVER_REPORTS[options.name].write(
        _read_silver(spark, options), options.table, options.format
    )


@command(choice_option(BRONZE_REPORTS), BRONZE_SOURCE, TABLE, FORMAT)
def audit(spark: SparkSession, options: Namespace) -> None:
    """Rebuild a data quality report table from bronze messages."""
    BRONZE_REPORTS[options.name].write(
        _read_bronze(spark, options), options.table, options.format
    )


@command(
    choice_option(PLANS),
    path_option("--data", "the folder of recorded tables"),
    Option(
        "--output",
        metavar="PATH",
        help="a new Parquet table for the result, instead of printing it",
    ),
    _ROWS,
)
def plan(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined job or report on a directory of recorded tables."""
    result = PLANS[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


COMMANDS = (
    *(publish, preview, dashboard, history, as_of),
    *(compact, backfill, recover, redate, recount, retract),
    *(report, audit, plan),
)


def _read_bronze(spark: SparkSession, options: Namespace) -> DataFrame:
    return bronze_table(options.source, options.format).read(spark)


def _read_silver(spark: SparkSession, options: Namespace) -> DataFrame:
    return silver_table(options.source, options.format).read(spark)
