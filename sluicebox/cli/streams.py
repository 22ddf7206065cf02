"""Commands that stream from a topic or a table until interrupted."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sluicebox.cli.options import (
    BRONZE_SOURCE,
    FIELDS,
    FORMAT,
    TRIGGER_OPTIONS,
    SILVER_SOURCE,
    STREAM_OPTIONS,
    TOPIC_HELP,
    TOPIC_NAME,
    WINDOW_LENGTH,
    Option,
    command,
    path_option,
    minutes,
    open_silver,
    open_topic,
    build_run_config,
)
from sluicebox.model import (
    CLOCK_SKEW_TOLERANCE,
    MESSAGE_SCHEMA,
    SILVER_SCHEMA,
    WATERMARK_DELAY,
)
from sluicebox.sources.layers import (
    Lakehouse,
    quarantine_table,
    bronze_table,
    count_log_table,
    gold_table,
    silver_table,
)
from sluicebox.sources.table import open_table
from sluicebox.streaming import users
from sluicebox.streaming.bronze import (
    AUDITED_SCHEMA,
    start_ingest,
    start_resume,
    with_audit_columns,
)
from sluicebox.streaming.gold import (
    snapshot_table,
    split_future_events,
    start_change_log,
    start_finalized_counts,
    start_counts,
    start_snapshot_log,
)
from sluicebox.streaming.medallion import catch_up, start_live
from sluicebox.streaming.quarantine import (
    PARSED_SCHEMA,
    REJECTED_SCHEMA,
    start_validation,
)
from sluicebox.streaming.runner import start_append, supervise
from sluicebox.streaming.silver import WatermarkGuard, start_cleanse, start_single_hop
from sluicebox.streaming.sliding import SLIDING_SCHEMA, start_sliding_counts

_TOPIC_OPTIONS = (path_option("--source", TOPIC_HELP), TOPIC_NAME)
_WATERMARK_OPTIONS = (
    Option(
        "--delay",
        type=minutes,
        metavar="MINUTES",
        help="apply a watermark with this delay",
    ),
    Option(
        "--tolerance",
        type=minutes,
        default=CLOCK_SKEW_TOLERANCE,
        metavar="MINUTES",
        help="for fast clocks; default 10",
    ),
    Option(
        "--aside",
        metavar="PATH",
        help="the table for rows that --delay sets aside; default: beside the output",
    ),
)
_GUARD_OPTIONS = (
    *_WATERMARK_OPTIONS,
    Option(
        "--forget-ids",
        action="store_true",
        help="bound the state by forgetting ids behind the watermark",
    ),
    Option(
        "--rule",
        action="append",
        nargs=2,
        metavar=("STATUS", "SQL"),
        help="set aside events that break a rule",
    ),
)


@command(
    *_TOPIC_OPTIONS,
    *STREAM_OPTIONS,
    Option("--audit", action="store_true", help="add source_position and ingested_at"),
    Option(
        "--skip-stored",
        action="store_true",
        help="after a lost checkpoint, add only missing positions",
    ),
)
def bronze(spark: SparkSession, options: Namespace) -> None:
    """Ingest raw messages from a topic into the bronze table."""
    messages = _read_topic_stream(spark, options)
    table = bronze_table(
        options.table,
        options.format,
        AUDITED_SCHEMA if options.audit else MESSAGE_SCHEMA,
    )
    start_query = start_resume if options.skip_stored else start_ingest
    supervise(
        start_query(
            with_audit_columns(messages) if options.audit else messages,
            table,
            build_run_config(options),
        )
    )


@command(BRONZE_SOURCE, *STREAM_OPTIONS, FIELDS, *_GUARD_OPTIONS)
def silver(spark: SparkSession, options: Namespace) -> None:
    """Parse, validate and deduplicate bronze into a date-partitioned table of events."""
    _reject_rate_limit_with_once(options)
    guard = _build_guard(options, f"{options.table.rstrip('/')}_aside")
    supervise(
        start_cleanse(
            _read_bronze_stream(spark, options),
            open_silver(options),
            build_run_config(options),
            guard,
        )
    )


@command(
    SILVER_SOURCE,
    *STREAM_OPTIONS,
    WINDOW_LENGTH,
    *_WATERMARK_OPTIONS,
    Option(
        "--keep",
        choices=["current", "closed", "changes", "snapshots"],
        default="current",
        help="one current row per key (default); final counts only; a log of changes; a log of all counts",
    ),
)
def gold(spark: SparkSession, options: Namespace) -> None:
    """Count silver events by time window and event type."""
    if options.delay is not None and options.keep in ("changes", "snapshots"):
        raise SystemExit(
            f"--keep {options.keep} counts every event, so it takes no --delay"
        )
    events = _read_silver_stream(spark, options)
    run_config = build_run_config(options)
    table_args = (options.table, options.format)
    delay = (
        WATERMARK_DELAY
        if options.delay is None and options.keep == "closed"
        else options.delay
    )
    side_queries = []
    if delay is not None:
        _reject_rate_limit_with_once(options)
        quarantine_sink = open_table(
            options.aside or f"{options.table.rstrip('/')}_aside",
            SILVER_SCHEMA,
            format=options.format,
        )
        events, future_events = split_future_events(events, options.tolerance)
        side_queries.append(
            start_append(future_events, quarantine_sink, run_config.below("future"))
        )
    match options.keep:
        case "current":
            supervise(
                *side_queries,
                start_counts(
                    events, gold_table(*table_args), run_config, options.window, delay
                ),
            )
        case "closed":
            supervise(
                *side_queries,
                start_finalized_counts(
                    events,
                    count_log_table(*table_args),
                    run_config,
                    options.window,
                    delay,
                ),
            )
        case "changes":
            supervise(
                start_change_log(
                    events, count_log_table(*table_args), run_config, options.window
                )
            )
        case "snapshots":
            supervise(
                start_snapshot_log(
                    events, snapshot_table(*table_args), run_config, options.window
                )
            )


@command(
    *_TOPIC_OPTIONS,
    path_option("--root", "the folder for all tables and checkpoints"),
    FORMAT,
    *TRIGGER_OPTIONS,
    *_GUARD_OPTIONS,
)
def medallion(spark: SparkSession, options: Namespace) -> None:
    """Run bronze, silver and gold together; if one layer fails, stop all layers and report the error."""
    topic = open_topic(options.source, options.topic, options.rate_limit)
    lakehouse = Lakehouse(options.root, options.format)
    guard = _build_guard(options, lakehouse.aside.path)
    if options.once:
        catch_up(spark, topic, lakehouse, options.state_partitions, guard)
    else:
        supervise(
            *start_live(
                spark, topic, lakehouse, options.poll, options.state_partitions, guard
            )
        )


@command(*_TOPIC_OPTIONS, *STREAM_OPTIONS, FIELDS, *_GUARD_OPTIONS)
def single_hop(spark: SparkSession, options: Namespace) -> None:
    """Stream a topic directly to silver, deduplicating by event id and skipping bronze and validation."""
    _reject_rate_limit_with_once(options)
    guard = _build_guard(options, f"{options.table.rstrip('/')}_aside")
    supervise(
        start_single_hop(
            _read_topic_stream(spark, options),
            open_silver(options),
            build_run_config(options),
            guard,
        )
    )


@command(
    BRONZE_SOURCE,
    path_option("--rejected", "the table for rejected messages"),
    *STREAM_OPTIONS,
)
def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Split bronze into parsed events and rejected messages with a rejection reason."""
    parsed_table = open_table(options.table, PARSED_SCHEMA, format=options.format)
    rejected_table = open_table(
        options.rejected, REJECTED_SCHEMA, format=options.format
    )
    supervise(
        start_validation(
            _read_bronze_stream(spark, options),
            parsed_table,
            rejected_table,
            build_run_config(options),
        )
    )


@command(SILVER_SOURCE, *STREAM_OPTIONS)
def sliding(spark: SparkSession, options: Namespace) -> None:
    """Count events and distinct users per event type over a one-hour sliding window."""
    table = gold_table(options.table, options.format, SLIDING_SCHEMA)
    supervise(
        start_sliding_counts(
            _read_silver_stream(spark, options), table, build_run_config(options)
        )
    )


@command(SILVER_SOURCE, *STREAM_OPTIONS)
def profiles(spark: SparkSession, options: Namespace) -> None:
    """Maintain a running activity profile per user."""
    table = users.profile_table(options.table, options.format)
    supervise(
        users.start_profiles(
            _read_silver_stream(spark, options), table, build_run_config(options)
        )
    )


@command(SILVER_SOURCE, *STREAM_OPTIONS)
def conversions(spark: SparkSession, options: Namespace) -> None:
    """Record clicks followed by a purchase from the same user within the conversion window."""
    table = users.conversion_table(options.table, options.format)
    supervise(
        users.start_click_conversions(
            _read_silver_stream(spark, options), table, build_run_config(options)
        )
    )


COMMANDS = (
    bronze,
    silver,
    gold,
    medallion,
    single_hop,
    quarantine,
    sliding,
    profiles,
    conversions,
)


def _build_guard(
    options: Namespace, default_quarantine_path: str
) -> WatermarkGuard | None:
    if options.delay is None:
        if options.forget_ids or options.rule or options.aside:
            raise SystemExit("--forget-ids, --rule and --aside need --delay")
        return None
    rules = {status: expr(condition) for status, condition in options.rule or ()}
    quarantine_sink = quarantine_table(
        options.aside or default_quarantine_path, options.format
    )
    return WatermarkGuard(
        quarantine_sink, options.delay, options.tolerance, rules, options.forget_ids
    )


def _reject_rate_limit_with_once(options: Namespace) -> None:
    if options.once and options.rate_limit:
        raise SystemExit(
            "--rate-limit would cut the backlog out of time order, and so change which rows come first or late; "
            "run --once without it"
        )


def _read_topic_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return open_topic(options.source, options.topic, options.rate_limit).stream(spark)


def _read_bronze_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return bronze_table(options.source, options.format).stream(
        spark, options.rate_limit
    )


def _read_silver_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return silver_table(options.source, options.format).stream(
        spark, options.rate_limit
    )
