"""Plans that build, extend and repair the silver layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType, StringType, StructType

from sluicebox.functions.clock import DAY
from sluicebox.maintenance.silver import (
    backfill,
    repartition_by_utc_date,
    merge_with_schema_evolution,
)
from sluicebox.model import (
    ARRIVAL_ORDER,
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    MESSAGE_POSITION_COLUMNS,
    SILVER_SCHEMA,
    WATERMARK_DELAY,
    build_schema,
)
from sluicebox.operators.quality import message_rules
from sluicebox.plans import sql
from sluicebox.plans.workspace import BRONZE, TOPIC, Workspace
from sluicebox.sources.layers import quarantine_table, silver_table
from sluicebox.streaming.runner import await_completion
from sluicebox.streaming.silver import (
    WatermarkGuard,
    start_cleanse,
    start_merge,
    start_single_hop,
)


def silver_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into a new silver table, keeping the first valid message per event ID, and return the table."""
    workspace = Workspace(spark, data_dir)
    silver = silver_table(workspace.path("silver"))
    await_completion(
        start_cleanse(workspace.stream(BRONZE), silver, workspace.run(BRONZE))
    )
    return silver.read(spark)


SILVER_CLEANSE_SQL = (
    f"WITH {sql.PARSED_BRONZE} SELECT {sql.SILVER_COLUMNS} FROM cleansed"
)


def silver_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into a copy of silver, leaving existing rows unchanged, and return the full table."""
    workspace = Workspace(spark, data_dir)
    silver = workspace.silver_copy()
    await_completion(
        start_cleanse(workspace.stream(BRONZE), silver, workspace.run(BRONZE))
    )
    return silver.read(spark)


SILVER_CATCH_UP_SQL = f"""
WITH {sql.PARSED_BRONZE}, {sql.SILVER}
SELECT {sql.SILVER_COLUMNS} FROM silver
UNION ALL
SELECT {sql.SILVER_COLUMNS} FROM cleansed ANTI JOIN silver USING (event_id, event_date)
"""


def silver_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the arrivals into silver, dropping late rows and restarting mid-stream, and return the table."""
    workspace = Workspace(spark, data_dir)
    silver = silver_table(workspace.path("silver"))
    workspace.replay_valid(
        lambda events, run: start_merge(
            events, silver, run, ARRIVAL_ORDER, WATERMARK_DELAY
        )
    )
    return silver.read(spark)


SILVER_RESTART_SQL = f"""
WITH {sql.WATERMARKED}
SELECT {sql.SILVER_COLUMNS} FROM watermarked WHERE NOT is_late {sql.FIRST_ARRIVAL}
"""


def silver_forget_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the arrivals into silver with bounded state and return it; only the merge deduplicates evicted IDs."""
    workspace = Workspace(spark, data_dir)
    silver = silver_table(workspace.path("silver"))
    workspace.replay_valid(
        lambda events, run: start_merge(
            events, silver, run, ARRIVAL_ORDER, WATERMARK_DELAY, forget_ids=True
        )
    )
    return silver.read(spark)


SILVER_FORGET_IDS_SQL = f"""
WITH RECURSIVE {sql.DEDUP_WITHIN_WATERMARK}
SELECT {sql.SILVER_COLUMNS} FROM emitted
QUALIFY row_number() OVER (PARTITION BY event_id, event_date ORDER BY batch_no) = 1
"""


def single_hop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table deduplicated by event ID, skipping bronze and validation, and return it."""
    workspace = Workspace(spark, data_dir)
    events = silver_table(workspace.path("events"))
    await_completion(
        start_single_hop(workspace.stream(TOPIC), events, workspace.run(TOPIC))
    )
    return events.read(spark)


SINGLE_HOP_INGEST_SQL = f"WITH {sql.PARSED_TOPIC} SELECT {sql.SILVER_COLUMNS} FROM parsed {sql.FIRST_MESSAGE}"


def single_hop_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run single-hop ingestion in daily batches, quarantining future-dated and late messages, and return the table."""
    workspace = Workspace(spark, data_dir)
    events = silver_table(workspace.path("events"))
    guard = WatermarkGuard(quarantine_table(workspace.path("aside")))
    workspace.replay_messages(
        TOPIC, DAY, lambda messages, run: start_single_hop(messages, events, run, guard)
    )
    return events.read(spark)


SINGLE_HOP_LIVE_SQL = f"""
WITH {sql.PARSED_TOPIC}, {sql.build_guarded_watermark_ctes("day", f"CASE WHEN {sql.IS_FUTURE} THEN 'future' END")}
SELECT {sql.SILVER_COLUMNS} FROM watermarked WHERE NOT is_late {sql.FIRST_ARRIVAL}
"""


def silver_guarded_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver in weekly batches with a watermark guard and business rules, and return each bronze row's status."""
    workspace = Workspace(spark, data_dir)
    schema = build_schema(
        SILVER_SCHEMA,
        StructType([MESSAGE_SCHEMA[name] for name in MESSAGE_POSITION_COLUMNS]),
    )
    silver = silver_table(workspace.path("silver"), schema=schema)
    guard = WatermarkGuard(
        quarantine_table(workspace.path("aside")), rules=message_rules()
    )
    workspace.replay_messages(
        BRONZE,
        7 * DAY,
        lambda messages, run: start_cleanse(messages, silver, run, guard),
    )
    columns = [*MESSAGE_POSITION_COLUMNS, *EVENT_SCHEMA.names, "status"]
    stored = silver.read(spark).withColumn("status", lit("stored"))
    return stored.select(columns).union(guard.aside.read(spark).select(columns))


_FAULT = f"""
    CASE WHEN NOT {sql.IS_VALID} THEN 'invalid' WHEN {sql.IS_FUTURE} THEN 'future' WHEN event_id = '' THEN 'empty_id'
         WHEN event_type NOT IN ('click', 'view', 'purchase') THEN 'unknown_type' END"""

SILVER_GUARDED_ROUTING_SQL = f"""
WITH {sql.PARSED_BRONZE}, {sql.build_guarded_watermark_ctes("week", _FAULT)},
stored AS (SELECT arrival_id FROM watermarked WHERE NOT is_late {sql.FIRST_ARRIVAL})
SELECT topic, partition, "offset", user_id, event_type, timestamp, event_id,
       CASE WHEN fault IS NOT NULL THEN fault WHEN timestamp <= watermark THEN 'late'
            WHEN arrival_id IN (FROM stored) THEN 'stored' ELSE 'duplicate' END AS status
FROM arrivals JOIN watermarks USING (batch_no)
"""


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into a copy of silver, adding the `device` and `amount` columns, and return the table."""
    workspace = Workspace(spark, data_dir)
    added_fields = build_schema(device=StringType(), amount=DoubleType())
    return merge_with_schema_evolution(
        workspace.read(TOPIC), workspace.silver_copy(), added_fields
    ).read(spark)


SILVER_SCHEMA_EVOLUTION_SQL = f"""
WITH {sql.PARSED_TOPIC}, {sql.SILVER}
SELECT {sql.SILVER_COLUMNS}, NULL::VARCHAR AS device, NULL::DOUBLE AS amount FROM silver
UNION ALL
SELECT {sql.SILVER_COLUMNS}, document ->> '$.device',
       CASE WHEN json_type(document, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(document ->> '$.amount' AS DOUBLE) END
FROM cleansed ANTI JOIN silver USING (event_id, event_date)
"""


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a copy of silver starting from the date of the oldest bronze message and return the full table."""
    workspace = Workspace(spark, data_dir)
    silver = workspace.silver_copy()
    backfill(workspace.read(BRONZE), silver)
    return silver.read(spark)


SILVER_BACKFILL_SQL = f"""
WITH {sql.PARSED_BRONZE}, {sql.SILVER}
SELECT {sql.SILVER_COLUMNS} FROM silver WHERE event_date < ALL (SELECT timestamp::DATE FROM bronze)
UNION ALL
SELECT {sql.SILVER_COLUMNS} FROM cleansed WHERE event_date >= (SELECT min(timestamp)::DATE FROM bronze)
"""


def silver_redate_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition a copy of silver by UTC date, removing duplicates, and return the table."""
    silver = Workspace(spark, data_dir).silver_copy()
    repartition_by_utc_date(spark, silver)
    return silver.read(spark)


SILVER_REDATE_UTC_SQL = f"""
WITH {sql.SILVER}
SELECT user_id, event_type, timestamp, event_id, timestamp::DATE AS event_date
FROM silver
QUALIFY row_number() OVER (
    PARTITION BY event_id, timestamp::DATE ORDER BY silver.event_date <> timestamp::DATE, silver.event_date
) = 1
"""
