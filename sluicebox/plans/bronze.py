"""Plans for the topic and the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, octet_length

from sluicebox.maintenance.bronze import compact
from sluicebox.model import MESSAGE_POSITION_COLUMNS
from sluicebox.monitoring.ingest import with_missing_reason
from sluicebox.operators.parsing import decode, preview_messages
from sluicebox.plans import sql
from sluicebox.plans.workspace import (
    BRONZE,
    OUTBOX,
    TOPIC,
    Workspace,
    read_appended_since,
)
from sluicebox.sources.layers import bronze_table
from sluicebox.sources.table import BatchId
from sluicebox.sources.topic import FolderTopic, publish
from sluicebox.streaming.bronze import (
    AUDITED_SCHEMA,
    start_ingest,
    start_resume,
    with_audit_columns,
)
from sluicebox.streaming.runner import await_completion


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox as keyless JSON messages and return each message with its parsed payload fields."""
    workspace = Workspace(spark, data_dir)
    topic = FolderTopic(workspace.path("topic"))
    publish(workspace.read(OUTBOX), topic)
    fields = from_json(
        "value_text",
        "user_id int, event_type string, timestamp bigint, event_id string",
    )
    published = decode(topic.table.read(spark)).withColumn("fields", fields)
    return published.select(
        "topic", "key_text", "value_text", "fields.*"
    ).withColumnsRenamed(
        {
            "key_text": "message_key",
            "value_text": "payload",
            "timestamp": "epoch_seconds",
        }
    )


PUBLISH_EVENTS_SQL = """
SELECT 'user_events' AS topic, NULL::VARCHAR AS message_key,
       json_object('user_id', user_id, 'event_type', event_type, 'timestamp', epoch_seconds,
                   'event_id', event_id)::VARCHAR AS payload,
       user_id, event_type, epoch_seconds, event_id
FROM (SELECT *, floor(epoch_us(timestamp) / 1e6)::BIGINT AS epoch_seconds FROM outbox_events)
"""


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new bronze table and return its rows with hex-encoded keys and values."""
    workspace = Workspace(spark, data_dir)
    bronze = bronze_table(workspace.path("bronze"))
    await_completion(
        start_ingest(workspace.stream(TOPIC), bronze, workspace.run(TOPIC))
    )
    return _hex_encode_messages(bronze.read(spark))


BRONZE_INGEST_SQL = f"""
WITH {sql.TOPIC}
SELECT topic, partition, "offset", timestamp, timestampType, hex(key) AS key_hex, hex(value) AS value_hex
FROM topic
"""


def bronze_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic with audit columns and return each message's source position, size and ingestion time."""
    workspace = Workspace(spark, data_dir)
    bronze = bronze_table(workspace.path("bronze"), schema=AUDITED_SCHEMA)
    await_completion(
        start_ingest(
            with_audit_columns(workspace.stream(TOPIC)), bronze, workspace.run(TOPIC)
        )
    )
    value_bytes = octet_length("value").cast("bigint").alias("value_bytes")
    return bronze.read(spark).select(
        *MESSAGE_POSITION_COLUMNS, "source_position", value_bytes, "ingested_at"
    )


def bronze_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of bronze from the topic and return the appended messages with the reason each was missing."""
    workspace = Workspace(spark, data_dir)
    bronze = bronze_table(workspace.path("bronze"))
    bronze.append_once(workspace.read(BRONZE), BatchId("recorded", 0))
    before_resume = bronze.read(spark)
    await_completion(
        start_resume(workspace.stream(TOPIC), bronze, workspace.run(TOPIC))
    )
    appended = with_missing_reason(
        read_appended_since(before_resume, bronze), before_resume
    )
    return appended.select(
        *MESSAGE_POSITION_COLUMNS,
        "timestamp",
        F.hex("value").alias("value_hex"),
        "reason",
    )


BRONZE_RESUME_SQL = f"""
WITH {sql.TOPIC}, {sql.BRONZE},
ends AS (SELECT topic, partition, max("offset") AS stored_offset FROM bronze GROUP BY ALL)
SELECT topic, partition, "offset", timestamp, hex(value) AS value_hex,
       CASE WHEN stored_offset IS NULL THEN 'new_partition'
            WHEN "offset" > stored_offset THEN 'tail' ELSE 'hole' END AS reason
FROM topic ANTI JOIN bronze USING (topic, partition, "offset") LEFT JOIN ends USING (topic, partition)
"""


def bronze_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze into date partitions, dropping duplicates from retried appends, and return the new table."""
    workspace = Workspace(spark, data_dir)
    compacted = compact(spark, BRONZE.table(data_dir), workspace.path("compacted"))
    return _hex_encode_messages(compacted.read(spark), "message_date")


BRONZE_COMPACT_SQL = f"""
WITH {sql.BRONZE}
SELECT DISTINCT topic, partition, "offset", timestamp, timestampType, hex(key) AS key_hex,
       hex(value) AS value_hex, timestamp::DATE AS message_date
FROM bronze
"""


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the key and value of every bronze message as text so the raw data can be searched."""
    return decode(BRONZE.read(spark, data_dir))


DECODE_PAYLOAD_SQL = f"""
WITH {sql.BRONZE}
SELECT topic, partition, "offset", timestamp, try(decode(key)) AS key_text, try(decode(value)) AS value_text
FROM bronze
"""


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 oldest bronze messages, decoded as text."""
    return preview_messages(BRONZE.read(spark, data_dir))


BRONZE_PREVIEW_SQL = (
    f'{DECODE_PAYLOAD_SQL} ORDER BY timestamp, topic, partition, "offset" LIMIT 20'
)


def _hex_encode_messages(messages: DataFrame, *extra_columns: str) -> DataFrame:
    hex_columns = [F.hex(name).alias(f"{name}_hex") for name in ("key", "value")]
    return messages.select(
        *MESSAGE_POSITION_COLUMNS,
        "timestamp",
        "timestampType",
        *hex_columns,
        *extra_columns,
    )
