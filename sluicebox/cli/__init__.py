"""Refine a stream of raw user events into bronze, silver and gold tables."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sluicebox.cli import arrivals, batch, streams
from sluicebox.session import build_session
from sluicebox.streaming.progress import ProgressLogger

COMMANDS = (*streams.COMMANDS, *batch.COMMANDS, *arrivals.COMMANDS)

_LOG = logging.getLogger("sluicebox")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands, using each command's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="sluicebox", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        for option in command.options:
            subparser.add_argument(option.flag, **option.settings)
        subparser.set_defaults(action=command.action)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. A keyboard interrupt exits cleanly; other exceptions propagate."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    _LOG.setLevel(logging.INFO)
    session = spark or _create_spark_session(options.command)
    try:
        options.action(session, options)
    except KeyboardInterrupt:
        _LOG.info("%s was interrupted; it is safe to run it again", options.command)
        return 130
    finally:
        if spark is None:
            session.stop()
    return 0


def _create_spark_session(command: str) -> SparkSession:
    spark = build_session(f"sluicebox {command}")
    spark.streams.addListener(ProgressLogger())
    return spark
