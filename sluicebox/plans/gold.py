"""Plans that maintain, snapshot and correct the gold window counts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.types import LongType

from sluicebox.maintenance.gold import (
    correct_for_late_events,
    publish_current_counts,
    publish_count_history,
    recompute_counts,
    refresh_counts,
    retract_users,
)
from sluicebox.maintenance.silver import merge_arrivals
from sluicebox.model import GOLD_HISTORY_SCHEMA, GOLD_KEY, GOLD_SCHEMA, build_schema
from sluicebox.operators.quality import is_valid
from sluicebox.operators.windows import get_current_counts
from sluicebox.plans import sql
from sluicebox.plans.workspace import ARRIVALS, GOLD_LOG, SILVER, Workspace
from sluicebox.session import materialize
from sluicebox.sources.layers import gold_table, silver_table, with_gold_partition
from sluicebox.sources.table import Table
from sluicebox.streaming.gold import (
    read_counts_as_of,
    snapshot_table,
    start_counts,
    start_snapshot_log,
)
from sluicebox.streaming.runner import await_completion

_ASKED = (-1, 0, 3, 1000)


def gold_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into a gold table and return the counts per 10-minute window and event type."""
    workspace = Workspace(spark, data_dir)
    gold = gold_table(workspace.path("gold"))
    await_completion(
        start_counts(workspace.stream(SILVER), gold, workspace.run(SILVER))
    )
    return gold.read(spark).select(GOLD_SCHEMA.names)


GOLD_WINDOW_COUNTS_SQL = f"""
WITH {sql.SILVER}
SELECT {sql.WINDOW_COLUMNS}, event_type, count(*) AS event_count FROM silver GROUP BY ALL
"""


def gold_snapshot_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a full snapshot of the window counts after each batch of arrivals and return the log."""
    return _build_snapshot_log(Workspace(spark, data_dir)).read(spark)


GOLD_SNAPSHOT_LOG_SQL = f"""
WITH {sql.ARRIVALS}
SELECT snapshots.batch_no, {sql.WINDOW_COLUMNS}, event_type, count(*) AS event_count
FROM (SELECT DISTINCT batch_no FROM arrivals) AS snapshots
JOIN valid_arrivals ON valid_arrivals.batch_no <= snapshots.batch_no
GROUP BY ALL
"""


def gold_as_of_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot log and return the counts before the first batch, as of batches 0 and 3, and at the end."""
    log = _build_snapshot_log(Workspace(spark, data_dir))
    counts = [
        read_counts_as_of(spark, log, batch).select(
            lit(batch).alias("as_of_batch"), "*"
        )
        for batch in _ASKED
    ]
    return reduce(DataFrame.union, counts)


GOLD_AS_OF_BATCH_SQL = f"""
SELECT as_of_batch, log.*
FROM (SELECT unnest({list(_ASKED)}) AS as_of_batch)
JOIN ({GOLD_SNAPSHOT_LOG_SQL}) AS log
    ON log.batch_no = (SELECT max(batch_no) FROM event_batches WHERE batch_no <= as_of_batch)
"""


def gold_log_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the unnumbered gold log to one row per count, with its first and last snapshot, and return the table."""
    history = Workspace(spark, data_dir).table("history", GOLD_HISTORY_SCHEMA)
    publish_count_history(spark, GOLD_LOG.table(data_dir), history)
    return history.read(spark)


GOLD_LOG_HISTORY_SQL = """
WITH from_last AS (
    SELECT *, row_number() OVER (PARTITION BY window_start, window_end, event_type ORDER BY event_count DESC) AS place
    FROM gold_snapshots
),
numbered AS (SELECT *, max(place) OVER () + 1 - place AS number FROM from_last)
SELECT make_timestamp(epoch_us(window_start)) AS window_start, make_timestamp(epoch_us(window_end)) AS window_end,
       event_type, event_count, min(number) AS first_snapshot, max(number) AS last_snapshot
FROM numbered GROUP BY ALL
"""


def gold_dashboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard table: the gold log's current count per window and event type."""
    reporting_table = Workspace(spark, data_dir).table("reporting", GOLD_SCHEMA)
    publish_current_counts(spark, GOLD_LOG.table(data_dir), reporting_table)
    return reporting_table.read(spark)


GOLD_DASHBOARD_TABLE_SQL = f"WITH {sql.CURRENT_GOLD} FROM current_gold"


def gold_backfill_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert counts recomputed from silver into the logged counts and return the new and previous values."""
    workspace = Workspace(spark, data_dir)
    gold = gold_table(workspace.path("gold"))
    logged_counts = get_current_counts(workspace.read(GOLD_LOG))
    gold.append(with_gold_partition(logged_counts))
    recompute_counts(workspace.read(SILVER), gold)
    previous_counts = logged_counts.withColumnRenamed("event_count", "previous_count")
    return (
        gold.read(spark)
        .select(GOLD_SCHEMA.names)
        .join(previous_counts, list(GOLD_KEY), "left")
    )


GOLD_BACKFILL_UPSERT_SQL = f"""
WITH {sql.CURRENT_GOLD}, recounted AS ({GOLD_WINDOW_COUNTS_SQL})
SELECT window_start, window_end, event_type,
       coalesce(recounted.event_count, current_gold.event_count) AS event_count,
       current_gold.event_count AS previous_count
FROM current_gold FULL JOIN recounted USING (window_start, window_end, event_type)
"""


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the arrivals into a copy of silver, refresh its gold table, and return the changed counts."""
    workspace = Workspace(spark, data_dir)
    silver = workspace.silver_copy()
    gold = gold_table(workspace.path("gold"))
    recompute_counts(workspace.read(SILVER), gold)
    arrivals = workspace.read(ARRIVALS)
    merge_arrivals(arrivals, silver)
    return refresh_counts(arrivals, silver, gold)


GOLD_INCREMENTAL_REFRESH_SQL = f"""
WITH {sql.ARRIVALS}, {sql.SILVER},
events AS (
    SELECT timestamp, event_type, false AS is_new FROM silver
    UNION ALL
    SELECT timestamp, event_type, true FROM valid_arrivals ANTI JOIN silver USING (event_id, event_date)
    QUALIFY row_number() OVER (PARTITION BY event_id, event_date ORDER BY batch_no, arrival_id) = 1
)
SELECT {sql.WINDOW_COLUMNS}, event_type, count(*) FILTER (NOT is_new) AS previous_count,
       count(*) FILTER (is_new) AS added_count, count(*) AS event_count
FROM events GROUP BY ALL HAVING added_count > 0
"""


def retract_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete users with over 5% of all events from copies of silver and gold and return the old and new counts."""
    workspace = Workspace(spark, data_dir)
    events = workspace.read(SILVER)
    silver = workspace.silver_copy()
    gold = gold_table(workspace.path("gold"))
    recompute_counts(events, gold)
    before = materialize(
        gold.read(spark).select(*GOLD_KEY, col("event_count").alias("previous_count"))
    )
    retract_users(
        events.groupBy("user_id").count().filter(20 * col("count") > events.count()),
        silver,
        gold,
    )
    removed_count = (col("previous_count") - zeroifnull("event_count")).alias(
        "removed_count"
    )
    return before.join(gold.read(spark), list(GOLD_KEY), "left").select(
        *before.columns, removed_count, "event_count"
    )


RETRACT_USER_EVENTS_SQL = f"""
WITH {sql.SILVER},
retracted AS (SELECT user_id FROM silver GROUP BY user_id HAVING 20 * count(*) > (SELECT count(*) FROM silver))
SELECT {sql.WINDOW_COLUMNS}, event_type, count(*) AS previous_count, count(retracted.user_id) AS removed_count,
       nullif(count(*) - count(retracted.user_id), 0) AS event_count
FROM silver LEFT JOIN retracted ON retracted.user_id = silver.user_id GROUP BY ALL
"""


def late_event_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover late events dropped by the watermark and return the published and corrected counts."""
    workspace = Workspace(spark, data_dir)
    breakdown_schema = build_schema(live_count=LongType(), recovered_count=LongType())
    gold = gold_table(
        workspace.path("gold"), schema=build_schema(GOLD_SCHEMA, breakdown_schema)
    )
    correct_for_late_events(
        workspace.read(ARRIVALS).filter(is_valid()),
        silver_table(workspace.path("recovered")),
        gold,
    )
    return gold.read(spark).select(*GOLD_KEY, *breakdown_schema.names, "event_count")


LATE_EVENT_CORRECTION_SQL = f"""
WITH {sql.WATERMARKED},
live AS (FROM watermarked WHERE NOT is_late {sql.FIRST_ARRIVAL}),
recovered AS (FROM watermarked ANTI JOIN live USING (event_id) {sql.FIRST_ARRIVAL})
SELECT {sql.WINDOW_COLUMNS}, event_type, count(*) FILTER (NOT is_late) AS live_count,
       count(*) FILTER (is_late) AS recovered_count, count(*) AS event_count
FROM (FROM live UNION ALL FROM recovered) GROUP BY ALL
"""


def _build_snapshot_log(workspace: Workspace) -> Table:
    log = snapshot_table(workspace.path("snapshots"))
    workspace.replay(lambda stream, run: start_snapshot_log(stream, log, run))
    return log
