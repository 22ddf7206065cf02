"""Commands that process an arrivals table, which holds parsed events in numbered batches."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from sluicebox.cli.options import (
    FORMAT,
    STREAM_OPTIONS,
    TABLE,
    Option,
    command,
    path_option,
    minutes,
    build_run_config,
)
from sluicebox.maintenance import silver
from sluicebox.model import ARRIVAL_SCHEMA, WATERMARK_DELAY
from sluicebox.operators.quality import is_valid, standard_rules
from sluicebox.sources.layers import silver_table
from sluicebox.sources.table import Table, open_table
from sluicebox.streaming import quarantine, users
from sluicebox.streaming.progress import REPORT_SCHEMA, start_batch_report
from sluicebox.streaming.runner import supervise

_SOURCE = path_option("--source", "the table of arrivals")
_QUARANTINE = path_option("--aside", "the table for the rows that are set aside")
_DELAY = Option(
    "--delay",
    type=minutes,
    default=WATERMARK_DELAY,
    metavar="MINUTES",
    help="default: 10",
)


@command(
    _SOURCE,
    _QUARANTINE,
    *STREAM_OPTIONS,
    Option(
        "--rule",
        action="append",
        nargs=2,
        metavar=("NAME", "SQL"),
        help="use instead of the standard rules",
    ),
)
def rules(spark: SparkSession, options: Namespace) -> None:
    """Quarantine arrivals that violate business rules, recording the names of the violated rules."""
    active_rules = (
        {name: expr(condition) for name, condition in options.rule}
        if options.rule
        else standard_rules()
    )
    tables = _open_valid_and_quarantine_tables(
        options, quarantine.RULE_VIOLATION_SCHEMA
    )
    supervise(
        quarantine.start_rule_check(
            _read_arrivals_stream(spark, options),
            active_rules,
            *tables,
            build_run_config(options),
        )
    )


@command(_SOURCE, _QUARANTINE, *STREAM_OPTIONS, _DELAY)
def clock_guard(spark: SparkSession, options: Namespace) -> None:
    """Quarantine invalid, future-dated and late arrivals without letting clock skew advance the watermark."""
    tables = _open_valid_and_quarantine_tables(
        options, quarantine.QUARANTINED_ARRIVAL_SCHEMA
    )
    supervise(
        quarantine.start_clock_skew_guard(
            _read_arrivals_stream(spark, options),
            *tables,
            build_run_config(options),
            options.delay,
        )
    )


@command(_SOURCE, *STREAM_OPTIONS, _DELAY)
def sessions(spark: SparkSession, options: Namespace) -> None:
    """Append each user session once the watermark passes its end."""
    table = open_table(options.table, users.SESSION_SCHEMA, format=options.format)
    events = _read_arrivals_stream(spark, options).filter(is_valid())
    supervise(
        users.start_closed_sessions(
            events, table, build_run_config(options), delay=options.delay
        )
    )


@command(_SOURCE, *STREAM_OPTIONS, _DELAY)
def batch_report(spark: SparkSession, options: Namespace) -> None:
    """Record per-batch counts of invalid, late, duplicate and new arrivals."""
    table = open_table(options.table, REPORT_SCHEMA, format=options.format)
    supervise(
        start_batch_report(
            _read_arrivals_stream(spark, options),
            table,
            build_run_config(options),
            options.delay,
        )
    )


@command(
    _SOURCE,
    TABLE,
    Option(
        "--match",
        metavar="SQL",
        help="when source and target rows of one id match (default: on equal dates)",
    ),
    FORMAT,
)
def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge arrivals into silver, inserting only those that match no existing row."""
    arrivals = _open_arrivals_table(options).read(spark)
    table = silver_table(options.table, options.format)
    if options.match:
        silver.merge_unless_matched(arrivals, table, options.match)
    else:
        silver.merge_arrivals(arrivals, table)


@command(_SOURCE, TABLE, FORMAT)
def correct(spark: SparkSession, options: Namespace) -> None:
    """Upsert the latest arrival for each event ID and date into silver."""
    table = silver_table(options.table, options.format).with_stored_columns(spark)
    silver.apply_corrections(_open_arrivals_table(options).read(spark), table)


COMMANDS = (rules, clock_guard, sessions, batch_report, merge, correct)


def _open_arrivals_table(options: Namespace) -> Table:
    return open_table(options.source, ARRIVAL_SCHEMA, format=options.format)


def _read_arrivals_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return _open_arrivals_table(options).stream(spark, options.rate_limit)


def _open_valid_and_quarantine_tables(
    options: Namespace, quarantine_schema: StructType
) -> tuple[Table, Table]:
    valid_table = open_table(options.table, ARRIVAL_SCHEMA, format=options.format)
    return valid_table, open_table(
        options.aside, quarantine_schema, format=options.format
    )
