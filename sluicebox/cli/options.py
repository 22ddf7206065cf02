"""How commands are declared, and the options that several of them share."""

from argparse import Namespace
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

from sluicebox.model import DEFAULT_TOPIC, SILVER_SCHEMA, WINDOW, build_schema
from sluicebox.sources.layers import silver_table
from sluicebox.sources.table import Table
from sluicebox.sources.topic import FolderTopic, KafkaTopic, Topic
from sluicebox.streaming.runner import Run

KAFKA_PREFIX = "kafka://"


class Option:
    """One argument, in the terms of `ArgumentParser.add_argument`."""

    def __init__(self, flag: str, **settings: Any):
        self.flag = flag
        self.settings = settings


@dataclass(frozen=True)
class Command:
    """A function that can be run from the command line, and its options."""

    action: Callable[[SparkSession, Namespace], None]
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        return self.action.__name__.replace("_", "-")

    @property
    def summary(self) -> str:
        return self.action.__doc__


def command(
    *options: Option,
) -> Callable[[Callable[[SparkSession, Namespace], None]], Command]:
    """Decorate a function of the session and the parsed options as a command."""
    return lambda action: Command(action, options)


def path_option(flag: str, help: str) -> Option:
    """A required path."""
    return Option(flag, required=True, metavar="PATH", help=help)


def choice_option(names: Iterable[str]) -> Option:
    """A positional `name` out of a set."""
    return Option(
        "name", choices=sorted(names), metavar="NAME", help="one of: %(choices)s"
    )


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


TOPIC_HELP = f"{KAFKA_PREFIX}HOST:PORT[,...], or a folder of messages"

BRONZE_SOURCE = path_option("--source", "the bronze table")
SILVER_SOURCE = path_option("--source", "the silver table")
TABLE = path_option("--table", "the table to write")
FORMAT = Option(
    "--format",
    default="parquet",
    help="the format of the tables (default: %(default)s)",
)
TOPIC_NAME = Option(
    "--topic", default=DEFAULT_TOPIC, help="the topic's name (default: %(default)s)"
)
FIELDS = Option(
    "--fields",
    metavar="DDL",
    help="further payload fields, such as 'device string, amount double'",
)
WINDOW_LENGTH = Option(
    "--window", type=minutes, default=WINDOW, metavar="MINUTES", help="default: 10"
)
TRIGGER_OPTIONS = (
    Option("--once", action="store_true", help="process what is there, then stop"),
    Option(
        "--poll",
        type=seconds,
        default="1",
        metavar="SECONDS",
        help="time between batches (default: 1)",
    ),
    Option(
        "--rate-limit",
        type=int,
        metavar="N",
        help="the most Kafka messages, or files, per batch",
    ),
    Option(
        "--state-partitions", type=int, metavar="N", help="fixed at the first start"
    ),
)
STREAM_OPTIONS = (
    TABLE,
    path_option("--checkpoint", "this job's own folder on shared storage"),
    FORMAT,
    *TRIGGER_OPTIONS,
)


def build_run_config(options: Namespace) -> Run:
    """How the `STREAM` options say a job is to be run."""
    return Run(
        options.checkpoint,
        None if options.once else options.poll,
        options.state_partitions,
    )


def open_topic(address: str, name: str, rate_limit: int | None = None) -> Topic:
    """The topic at an address as `TOPIC_HELP` describes it."""
    if address.startswith(KAFKA_PREFIX):
        return KafkaTopic(address.removeprefix(KAFKA_PREFIX), name, rate_limit)
    return FolderTopic(address, name, rate_limit)


def open_silver(options: Namespace) -> Table:
    """The silver table that `TABLE`, `FORMAT` and `FIELDS` describe."""
    schema = (
        build_schema(SILVER_SCHEMA, DataType.fromDDL(options.fields))
        if options.fields
        else SILVER_SCHEMA
    )
    return silver_table(options.table, options.format, schema)
