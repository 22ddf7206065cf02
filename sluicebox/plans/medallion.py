"""End-to-end plans from raw messages to window counts."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from sluicebox.functions.clock import DAY
from sluicebox.model import GOLD_SCHEMA, MESSAGE_POSITION_COLUMNS
from sluicebox.operators.dedup import cleanse
from sluicebox.operators.windows import count_by_window
from sluicebox.plans import sql
from sluicebox.plans.workspace import BRONZE, TOPIC, Workspace
from sluicebox.sources.layers import Lakehouse
from sluicebox.sources.recording import Recording
from sluicebox.sources.topic import FolderTopic
from sluicebox.streaming.medallion import catch_up, start_live
from sluicebox.streaming.runner import running
from sluicebox.streaming.silver import WatermarkGuard

_LOG = logging.getLogger(__name__)

_CLEANSED_COUNTS = f"SELECT {sql.WINDOW_COLUMNS}, event_type, count(*) AS event_count FROM cleansed GROUP BY ALL"


def tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, deduplicated bronze events per 10-minute window and event type, without intermediate tables."""
    return count_by_window(cleanse(BRONZE.read(spark, data_dir)))


TUMBLING_COUNTS_SQL = f"WITH {sql.PARSED_BRONZE} {_CLEANSED_COUNTS}"


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic through new bronze, silver and gold tables sequentially and return gold."""
    workspace = Workspace(spark, data_dir)
    lake = Lakehouse(workspace.path("lake"))
    catch_up(
        spark,
        FolderTopic(TOPIC.table(data_dir).path),
        lake,
        workspace.run(TOPIC).state_partitions,
    )
    return lake.gold.read(spark).select(GOLD_SCHEMA.names)


MEDALLION_END_TO_END_SQL = f"WITH {sql.PARSED_TOPIC} {_CLEANSED_COUNTS}"


def medallion_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three layers concurrently on a live topic while a dashboard reads gold, and return the final counts.

    Messages arrive in two batches, ordered by send time. Bronze is rate-limited to half a batch per
    micro-batch, so silver and gold process one micro-batch while bronze ingests the next.
    """
    workspace = Workspace(spark, data_dir)
    lake = Lakehouse(workspace.path("lake"))
    num_partitions = workspace.run(TOPIC).state_partitions
    batches = Recording.in_order(
        workspace.read(TOPIC),
        workspace.path("topic"),
        ("timestamp", *MESSAGE_POSITION_COLUMNS),
        batches=2,
        files_per_batch=2 * num_partitions,
    )
    topic = FolderTopic(batches.feed.path, max_files=num_partitions)

    queries = start_live(
        spark, topic, lake, timedelta(milliseconds=100), num_partitions
    )
    with running(*queries):
        for batch_no in batches.batch_numbers:
            batches.release(batch_no)
            queries[0].processAllAvailable()
            _log_dashboard_totals(spark, lake)
        for query in queries[1:]:
            query.processAllAvailable()
            _log_dashboard_totals(spark, lake)
    return lake.gold.read(spark).select(GOLD_SCHEMA.names)


MEDALLION_LIVE_SQL = MEDALLION_END_TO_END_SQL


def medallion_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline with a watermark guard and bounded state, restarting for each daily batch, and return gold."""
    workspace = Workspace(spark, data_dir)
    lake = Lakehouse(workspace.path("lake"))
    daily_batches = workspace.recorded_messages(TOPIC, DAY)
    lake.gold.create(spark)
    for batch_no in daily_batches.batch_numbers:
        daily_batches.release(batch_no)
        catch_up(
            spark,
            FolderTopic(daily_batches.feed.path),
            lake,
            guard=WatermarkGuard(lake.aside, forget_ids=True),
        )
    return lake.gold.read(spark).select(GOLD_SCHEMA.names)


_UNUSABLE = f"CASE WHEN NOT {sql.IS_VALID} OR {sql.IS_FUTURE} THEN 'unusable' END"

MEDALLION_BOUNDED_SQL = f"""
WITH RECURSIVE {sql.PARSED_TOPIC}, {sql.build_guarded_watermark_ctes("day", _UNUSABLE)}, {sql.EMITTED},
stored AS (FROM emitted QUALIFY row_number() OVER (PARTITION BY event_id, event_date ORDER BY batch_no) = 1)
SELECT {sql.WINDOW_COLUMNS}, event_type, count(*) AS event_count FROM stored GROUP BY ALL
"""


def _log_dashboard_totals(spark: SparkSession, lake: Lakehouse) -> None:
    row_count, event_count = (
        lake.gold.snapshot(spark)
        .agg(count("*"), zeroifnull(F.sum("event_count")))
        .first()
    )
    _LOG.info("the dashboard shows %d events in %d rows", event_count, row_count)
