"""Plans that parse and validate payloads and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sluicebox.maintenance.silver import recover
from sluicebox.model import ARRIVAL_SCHEMA, MESSAGE_POSITION_COLUMNS, SILVER_SCHEMA
from sluicebox.monitoring.payloads import field_sets, field_types_by_day
from sluicebox.operators.parsing import parse_messages, with_event_date
from sluicebox.operators.quality import check_schema, standard_rules, parse_valid_events
from sluicebox.plans import sql
from sluicebox.plans.workspace import ARRIVALS, BRONZE, TOPIC, Workspace
from sluicebox.sources.layers import silver_table
from sluicebox.streaming.quarantine import (
    PARSED_SCHEMA,
    REJECTED_SCHEMA,
    RULE_VIOLATION_SCHEMA,
    start_rule_check,
    start_validation,
)
from sluicebox.streaming.runner import await_completion


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every bronze row into a typed event with an event date. Unparseable fields are null."""
    return with_event_date(parse_messages(BRONZE.read(spark, data_dir))).select(
        *MESSAGE_POSITION_COLUMNS, *SILVER_SCHEMA.names
    )


PARSE_EVENTS_SQL = f"""
WITH {sql.PARSED_BRONZE}
SELECT topic, partition, "offset", {sql.SILVER_COLUMNS} FROM parsed
"""


def required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed bronze rows that have an event id, event type and timestamp, before deduplication."""
    return parse_valid_events(BRONZE.read(spark, data_dir)).select(
        *MESSAGE_POSITION_COLUMNS, *SILVER_SCHEMA.names
    )


REQUIRED_FIELDS_SQL = f"{PARSE_EVENTS_SQL} WHERE {sql.IS_VALID}"


def schema_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct set of payload fields in bronze, with its row count and first and last seen times."""
    return field_sets(BRONZE.read(spark, data_dir))


SCHEMA_CAPTURE_SQL = f"""
WITH {sql.PARSED_BRONZE}
SELECT CASE WHEN document IS NOT NULL
            THEN coalesce(array_to_string(list_sort(list_distinct(json_keys(document))), ','), '')
       END AS field_names,
       count(*) AS row_count, min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM documents GROUP BY ALL
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload fields and JSON types seen each day, flagging new field/type pairs."""
    return field_types_by_day(BRONZE.read(spark, data_dir))


SCHEMA_DRIFT_SQL = f"""
WITH {sql.PARSED_BRONZE},
members AS (
    SELECT sent_at::DATE AS message_date, unnest(json_keys(document)) AS field_name,
           unnest(json_type(document, '$.*')) AS kind
    FROM documents
),
days AS (
    SELECT message_date, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
                ELSE 'number' END AS json_type,
           count(*) AS row_count
    FROM members GROUP BY ALL
)
SELECT *, field_name IN ('user_id', 'event_type', 'timestamp', 'event_id') AS declared,
       message_date = min(message_date) OVER (PARTITION BY field_name, json_type) AS is_new
FROM days
"""


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event field of every topic message as ok, missing, mistyped or malformed."""
    return check_schema(TOPIC.read(spark, data_dir))


VALIDATE_SCHEMA_SQL = f"""
WITH {sql.PARSED_TOPIC},
checked AS (
    SELECT topic, partition, "offset",
           [CASE WHEN document IS NULL THEN 'malformed' WHEN field.text IS NULL THEN 'missing'
                 WHEN field.fits THEN 'ok' ELSE 'mistyped' END
            FOR field IN [
                {{text: document ->> '$.user_id', fits: user_id IS NOT NULL}},
                {{text: event_type, fits: json_type(document, '$.event_type') = 'VARCHAR'}},
                {{text: time_text, fits: timestamp IS NOT NULL}},
                {{text: event_id, fits: json_type(document, '$.event_id') = 'VARCHAR'}}
            ]] AS statuses
    FROM parsed
)
SELECT topic, partition, "offset", statuses[1] AS user_id_status, statuses[2] AS event_type_status,
       statuses[3] AS timestamp_status, statuses[4] AS event_id_status,
       statuses = ['ok', 'ok', 'ok', 'ok'] AS conforms
FROM checked
"""


def quarantine_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze into parsed events and rejected messages, and return each rejected message with its reason."""
    workspace = Workspace(spark, data_dir)
    parsed_table = workspace.table("parsed", PARSED_SCHEMA)
    rejected_table = workspace.table("rejected", REJECTED_SCHEMA)
    await_completion(
        start_validation(
            workspace.stream(BRONZE),
            parsed_table,
            rejected_table,
            workspace.run(BRONZE),
        )
    )
    return rejected_table.read(spark).select(
        *MESSAGE_POSITION_COLUMNS, "reason", F.hex("value").alias("value_hex")
    )


QUARANTINE_INVALID_SQL = f"""
WITH {sql.PARSED_BRONZE}
SELECT topic, partition, "offset",
       CASE WHEN document IS NULL THEN 'malformed_json' WHEN event_id IS NULL THEN 'missing_event_id'
            WHEN event_type IS NULL THEN 'missing_event_type' WHEN time_text IS NULL THEN 'missing_timestamp'
            ELSE 'bad_timestamp' END AS reason,
       hex(value) AS value_hex
FROM parsed WHERE NOT {sql.IS_VALID}
"""


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events that appear in bronze only with an incorrectly encoded timestamp, and return the written rows."""
    workspace = Workspace(spark, data_dir)
    recovered_table = silver_table(workspace.path("recovered"))
    recover(workspace.read(BRONZE), recovered_table)
    return recovered_table.read(spark)


QUARANTINE_REPAIR_SQL = f"""
WITH {sql.PARSED_BRONZE},
candidates AS (
    SELECT *, try_cast(time_text AS DOUBLE) AS number,
           floor(CASE WHEN number < 253402300800 THEN number ELSE number / 1000 END) AS seconds
    FROM parsed ANTI JOIN cleansed USING (event_id)
    WHERE event_id IS NOT NULL AND event_type IS NOT NULL
      AND (json_type(document, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR regexp_full_match(time_text, '[0-9]+'))
)
SELECT user_id, event_type, make_timestamp(seconds::BIGINT * 1000000) AS timestamp, event_id,
       make_timestamp(seconds::BIGINT * 1000000)::DATE AS event_date
FROM candidates WHERE number >= 0 AND seconds < 253402300800 {sql.FIRST_MESSAGE}
"""


def business_rules_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split arrivals by the standard business rules, and return each row's accepted flag and failed rules."""
    workspace = Workspace(spark, data_dir)
    accepted_table = workspace.table("accepted", ARRIVAL_SCHEMA)
    rejected_table = workspace.table("rejected", RULE_VIOLATION_SCHEMA)
    await_completion(
        start_rule_check(
            workspace.stream(ARRIVALS),
            standard_rules(),
            accepted_table,
            rejected_table,
            workspace.run(ARRIVALS),
        )
    )
    combined_df = (
        accepted_table.read(spark)
        .withColumn("failed_rules", lit(""))
        .unionByName(rejected_table.read(spark))
    )
    return combined_df.select(
        "arrival_id", "failed_rules", (col("failed_rules") == "").alias("accepted")
    )


BUSINESS_RULES_SPLIT_SQL = f"""
WITH {sql.ARRIVALS}
SELECT arrival_id,
       concat_ws(',', CASE WHEN event_id <> '' THEN NULL ELSE 'has_id' END,
                 CASE WHEN event_type IN ('view', 'click', 'purchase') THEN NULL ELSE 'known_type' END,
                 CASE WHEN user_id >= 1 THEN NULL ELSE 'positive_user' END,
                 CASE WHEN epoch_us(timestamp) - epoch_us(received_at) <= 600000000 THEN NULL
                      ELSE 'not_future' END) AS failed_rules,
       failed_rules = '' AS accepted
FROM arrivals
"""
