"""Plans that detect missing, duplicate, late and low-quality data."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.model import SILVER_KEY
from sluicebox.monitoring import audits, ingest
from sluicebox.operators.parsing import with_event_date
from sluicebox.operators.quality import is_valid
from sluicebox.operators.sketches import (
    KEY_FILTER_SCHEMA,
    build_bloom_filter,
    probe_bloom_filter,
)
from sluicebox.operators.windows import get_current_counts
from sluicebox.plans import sql
from sluicebox.plans.workspace import (
    ARRIVALS,
    BRONZE,
    GOLD_LOG,
    SILVER,
    TOPIC,
    Workspace,
)


def bronze_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from bronze and how many messages in each are recoverable from the topic."""
    return ingest.find_offset_gaps(
        BRONZE.read(spark, data_dir), TOPIC.read(spark, data_dir)
    )


BRONZE_OFFSET_GAPS_SQL = """
WITH gaps AS (
    SELECT topic, partition, "offset" + 1 AS first_missing,
           lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") - 1 AS last_missing
    FROM bronze_messages QUALIFY last_missing >= first_missing
)
SELECT *, last_missing - first_missing + 1 AS missing_count,
       (SELECT count(*) FROM topic_messages AS held
        WHERE held.topic = gaps.topic AND held.partition = gaps.partition
          AND held."offset" BETWEEN first_missing AND last_missing) AS recoverable_count
FROM gaps
"""


def ingest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion lag between the topic and bronze for each partition."""
    return ingest.compute_backlog(
        TOPIC.read(spark, data_dir), BRONZE.read(spark, data_dir)
    )


INGEST_BACKLOG_SQL = f"""
WITH {sql.TOPIC},
ends AS (SELECT topic, partition, max("offset") AS stored_offset FROM bronze_messages GROUP BY ALL),
compared AS (
    SELECT *, "offset" IS NOT NULL AND coalesce("offset" > stored_offset, true) AS is_pending
    FROM topic FULL JOIN ends USING (topic, partition)
)
SELECT topic, partition, stored_offset, max("offset") AS latest_offset,
       count(*) FILTER (is_pending) AS pending_messages,
       coalesce(sum(octet_length(value)) FILTER (is_pending), 0)::BIGINT AS pending_bytes,
       min(timestamp) FILTER (is_pending) AS oldest_pending
FROM compared GROUP BY ALL
"""


def partition_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily volume per topic partition to reveal skew and oversized messages."""
    return ingest.throughput(BRONZE.read(spark, data_dir))


PARTITION_THROUGHPUT_SQL = f"""
WITH {sql.BRONZE},
messages AS (
    SELECT topic, partition, timestamp::DATE AS message_date, coalesce(octet_length(value), 0) AS size,
           count(*) OVER (PARTITION BY topic, partition, date_trunc('minute', timestamp)) AS minute_count,
           count(*) OVER (PARTITION BY topic, timestamp::DATE) AS topic_count
    FROM (SELECT DISTINCT * FROM bronze)
)
SELECT topic, partition, message_date, count(*) AS message_count, sum(size)::BIGINT AS total_bytes,
       max(size) AS max_bytes, max(minute_count) AS peak_minute_count,
       count(*) / max(topic_count) AS topic_share
FROM messages GROUP BY ALL
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's bronze rows by outcome: replayed, rejected, duplicate, stored in silver or missing."""
    return audits.reconcile(BRONZE.read(spark, data_dir), SILVER.read(spark, data_dir))


LAYER_RECONCILIATION_SQL = f"""
WITH {sql.PARSED_BRONZE}, {sql.SILVER},
classed AS (
    SELECT parsed.sent_at::DATE AS message_date,
           CASE WHEN row_number() OVER (PARTITION BY topic, partition, "offset") > 1 THEN 'replayed'
                WHEN parsed.event_id IS NULL OR parsed.event_type IS NULL OR parsed.timestamp IS NULL
                THEN 'rejected'
                WHEN cleansed.event_id IS NULL THEN 'duplicate'
                WHEN silver.event_id IS NOT NULL THEN 'stored' ELSE 'missing' END AS class
    FROM parsed
    LEFT JOIN cleansed USING (topic, partition, "offset")
    LEFT JOIN silver ON silver.event_id = cleansed.event_id AND silver.event_date = cleansed.event_date
)
SELECT message_date, count(*) AS bronze_rows, count(*) FILTER (class = 'replayed') AS replayed_rows,
       count(*) FILTER (class = 'rejected') AS rejected_rows,
       count(*) FILTER (class = 'duplicate') AS duplicate_rows,
       count(*) FILTER (class = 'stored') AS stored_rows, count(*) FILTER (class = 'missing') AS missing_rows
FROM classed GROUP BY ALL
"""


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event IDs sent more than once; multiple versions indicate a conflict, not just a retry."""
    return audits.repeated_ids(BRONZE.read(spark, data_dir))


DUPLICATE_ID_REPORT_SQL = f"""
WITH {sql.PARSED_BRONZE}
SELECT event_id, count(DISTINCT (topic, partition, "offset")) AS message_count,
       count(DISTINCT (user_id, event_type, timestamp)) AS version_count,
       count(DISTINCT event_date) AS date_count, min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM parsed WHERE {sql.IS_VALID} GROUP BY event_id HAVING message_count > 1
"""


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each silver partition with data quality issues that the required-field check misses."""
    return audits.doubtful_rows(SILVER.read(spark, data_dir))


SILVER_QUALITY_REPORT_SQL = f"""
WITH {sql.SILVER}, reused AS (SELECT event_id FROM silver GROUP BY ALL HAVING count(DISTINCT event_date) > 1)
SELECT event_date, count(*) AS row_count, count(*) FILTER (user_id IS NULL) AS null_users,
       count(*) FILTER (event_type NOT IN ('view', 'click', 'purchase')) AS unknown_types,
       count(*) FILTER (regexp_replace(event_id, '[0-9a-fA-F]', '0', 'g')
                        <> '00000000-0000-0000-0000-000000000000') AS non_uuid_ids,
       count(*) FILTER (event_date <> timestamp::DATE) AS misdated_rows,
       count(*) FILTER (event_id IN (FROM reused)) AS reused_ids
FROM silver GROUP BY event_date
"""


def gold_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the logged gold counts against silver per day to find the dates that need recomputing."""
    return audits.compare_counts(
        get_current_counts(GOLD_LOG.read(spark, data_dir)), SILVER.read(spark, data_dir)
    )


GOLD_CONSISTENCY_AUDIT_SQL = f"""
WITH {sql.CURRENT_GOLD}, {sql.SILVER},
recounts AS (SELECT {sql.WINDOW_COLUMNS}, event_type, count(*) AS actual FROM silver GROUP BY ALL)
SELECT window_start::DATE AS window_date, count(*) FILTER (event_count = actual) AS equal_counts,
       count(*) FILTER (event_count <> actual) AS differing_counts,
       count(*) - count(actual) AS only_in_gold, count(*) - count(event_count) AS only_in_silver,
       coalesce(sum(event_count), 0)::BIGINT AS gold_events, coalesce(sum(actual), 0)::BIGINT AS silver_events
FROM current_gold FULL JOIN recounts USING (window_start, window_end, event_type) GROUP BY ALL
"""


def watermark_delay_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and events that each candidate watermark delay would have dropped."""
    return audits.compute_losses_by_delay(
        ARRIVALS.read(spark, data_dir).filter(is_valid())
    )


WATERMARK_DELAY_STUDY_SQL = f"""
WITH {sql.WATERMARKED},
delays AS (SELECT unnest([0, 1, 5, 10, 30, 60, 360, 1440]) AS delay_minutes),
ids AS (
    SELECT delay_minutes, event_id, count(*) AS arrived,
           count(*) FILTER (timestamp <= watermark + to_minutes(10 - delay_minutes)) AS late
    FROM delays, watermarked GROUP BY ALL
)
SELECT delay_minutes, coalesce(sum(late), 0)::BIGINT AS late_rows,
       count(*) FILTER (late = arrived) AS lost_events, lost_events / nullif(count(event_id), 0) AS lost_share
FROM delays LEFT JOIN ids USING (delay_minutes) GROUP BY delay_minutes
"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 delay between event time and message timestamp."""
    return ingest.delay_quantiles(BRONZE.read(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic's hot keys (user IDs and event IDs) using bounded memory."""
    return ingest.hot_keys(BRONZE.read(spark, data_dir))


def approx_stored_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the silver keys and flag the arrivals that need the exact merge check."""
    workspace = Workspace(spark, data_dir)
    bloom_filter = workspace.table("key_filter", KEY_FILTER_SCHEMA)
    bloom_filter.overwrite(build_bloom_filter(workspace.read(SILVER), SILVER_KEY))
    incoming = with_event_date(
        workspace.read(ARRIVALS).filter(is_valid(["event_id", "timestamp"]))
    )
    return probe_bloom_filter(
        incoming.select("arrival_id", *SILVER_KEY), bloom_filter.read(spark), SILVER_KEY
    )
