"""The medallion pipeline. Its three layers are linked only by tables, and each has its own checkpoint.

With a `WatermarkGuard` that expires IDs, state is bounded in every layer and the pipeline can run indefinitely.
"""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from sluicebox.sources.layers import Lakehouse
from sluicebox.sources.topic import Topic
from sluicebox.streaming.bronze import start_ingest
from sluicebox.streaming.gold import start_counts, start_stateless_counts
from sluicebox.streaming.runner import Run, running, supervise
from sluicebox.streaming.silver import WatermarkGuard, start_cleanse


def catch_up(
    spark: SparkSession,
    topic: Topic,
    lake: Lakehouse,
    state_partitions: int | None = None,
    guard: WatermarkGuard | None = None,
) -> None:
    """Process all available data through bronze, silver and gold in sequence. Raises if a layer fails."""
    for query in _start_layers(
        spark,
        topic,
        lake,
        Run(lake.checkpoints, state_partitions=state_partitions),
        guard,
    ):
        supervise(query)


def start_live(
    spark: SparkSession,
    topic: Topic,
    lake: Lakehouse,
    trigger_interval: timedelta,
    state_partitions: int | None = None,
    guard: WatermarkGuard | None = None,
) -> list[StreamingQuery]:
    """Start concurrent bronze, silver and gold queries, and return them in that order.

    Gold maintains one current row per window and event type. Dashboards should read it with `Table.snapshot`.
    """
    queries = []
    try:
        for query in _start_layers(
            spark,
            topic,
            lake,
            Run(lake.checkpoints, trigger_interval, state_partitions),
            guard,
        ):
            queries.append(query)
    except BaseException:
        with running(*queries):
            raise
    return queries


def _start_layers(
    spark: SparkSession,
    topic: Topic,
    lake: Lakehouse,
    run: Run,
    guard: WatermarkGuard | None,
) -> Iterator[StreamingQuery]:
    yield start_ingest(topic.stream(spark), lake.bronze, run.below("bronze"))
    yield start_cleanse(
        lake.bronze.stream(spark), lake.silver, run.below("silver"), guard
    )
    start_gold = start_counts if guard is None else start_stateless_counts
    yield start_gold(lake.silver.stream(spark), lake.gold, run.below("gold"))
