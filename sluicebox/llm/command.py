"""Command-line interface for the corpus jobs."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sluicebox.session import build_session

Job = Callable[[SparkSession, str], DataFrame]


def run_job(
    jobs: Sequence[Job], description: str, argv: Sequence[str] | None = None
) -> None:
    """Run the job selected by `argv`, or the only available job, and write its result to a new Parquet table."""
    jobs_by_name = {job.__name__: job for job in jobs}
    parser = argparse.ArgumentParser(description=description)
    parser.set_defaults(job=jobs[0].__name__)
    if len(jobs) > 1:
        parser.add_argument("job", choices=sorted(jobs_by_name))
    parser.add_argument(
        "--data", required=True, metavar="PATH", help="the folder of input tables"
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="a new Parquet table for the result",
    )
    options = parser.parse_args(argv)
    jobs_by_name[options.job](
        build_session("sluicebox corpus"), options.data
    ).write.parquet(options.output)
