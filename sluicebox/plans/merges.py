"""Plans that deduplicate, append and merge the recorded arrivals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import DateType

from sluicebox.maintenance.silver import (
    apply_corrections,
    merge_arrivals,
    merge_unless_matched,
    times_within,
)
from sluicebox.model import (
    ARRIVAL_ORDER,
    ARRIVAL_SCHEMA,
    EVENT_KEY,
    EVENT_SCHEMA,
    SILVER_KEY,
    SILVER_SCHEMA,
    build_schema,
)
from sluicebox.operators.dedup import first_per_key
from sluicebox.operators.joins import (
    prefilter_by_source_keys,
    find_unmatched_rows,
    with_change_type,
)
from sluicebox.operators.parsing import with_event_date
from sluicebox.operators.pruning import Footprint
from sluicebox.operators.quality import is_valid
from sluicebox.plans import sql
from sluicebox.plans.workspace import ARRIVALS, SILVER, Workspace, read_appended_since
from sluicebox.sources.table import BatchId


def dedup_by_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first arrival of each event ID, valid or not, with its total arrival count in `copies`."""
    deduplicated = first_per_key(
        ARRIVALS.read(spark, data_dir), EVENT_KEY, ARRIVAL_ORDER, copies=count("*")
    )
    return deduplicated.select("arrival_id", *EVENT_SCHEMA.names, "copies")


DEDUP_BY_EVENT_ID_SQL = f"""
WITH {sql.ARRIVALS}
SELECT arrival_id, user_id, event_type, timestamp, event_id, count(*) OVER (PARTITION BY event_id) AS copies
FROM arrivals {sql.FIRST_ARRIVAL}
"""


def new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrivals with no match in silver on event ID and event date."""
    incoming = with_event_date(ARRIVALS.read(spark, data_dir)).select(
        "arrival_id", *SILVER_SCHEMA.names
    )
    date_scope = Footprint.of(incoming, "event_date")
    candidates = prefilter_by_source_keys(
        date_scope.restrict(SILVER.read(spark, data_dir)),
        incoming,
        SILVER_KEY,
        date_scope.row_count,
    )
    # Rows with a null key never match and would skew the join by all landing in one task.
    has_key = is_valid(SILVER_KEY)
    return find_unmatched_rows(incoming.filter(has_key), candidates, SILVER_KEY).union(
        incoming.filter(~has_key)
    )


NEW_EVENTS_SQL = f"""
WITH {sql.ARRIVALS}, {sql.SILVER}
SELECT arrival_id, {sql.SILVER_COLUMNS} FROM arrivals ANTI JOIN silver USING (event_id, event_date)
"""


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge of each batch of arrivals into a copy of silver and return the table."""
    workspace = Workspace(spark, data_dir)
    silver = workspace.silver_copy()
    batches = workspace.recorded_batches()
    for batch_no in batches.batch_numbers:
        merge_arrivals(batches.read(batch_no), silver)
    return silver.read(spark)


INSERT_IF_ABSENT_SQL = f"""
WITH {sql.ARRIVALS}, {sql.SILVER}
SELECT {sql.SILVER_COLUMNS} FROM silver
UNION ALL
SELECT {sql.SILVER_COLUMNS} FROM valid_arrivals ANTI JOIN silver USING (event_id, event_date)
QUALIFY row_number() OVER (PARTITION BY event_id, event_date ORDER BY batch_no, arrival_id) = 1
"""


def merge_on_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert arrivals with no event ID match within 24 hours into a copy of silver and return the inserted rows."""
    workspace = Workspace(spark, data_dir)
    silver = workspace.silver_copy()
    before_merge = silver.read(spark)
    merge_unless_matched(
        workspace.read(ARRIVALS), silver, times_within(timedelta(hours=24))
    )
    return read_appended_since(before_merge, silver)


MERGE_ON_CONDITION_SQL = f"""
WITH {sql.ARRIVALS}, {sql.SILVER}, firsts AS (FROM valid_arrivals {sql.FIRST_ARRIVAL})
SELECT {sql.SILVER_COLUMNS} FROM firsts
WHERE NOT EXISTS (
    FROM silver
    WHERE silver.event_id = firsts.event_id
      AND silver.timestamp BETWEEN firsts.timestamp - INTERVAL 24 HOUR AND firsts.timestamp + INTERVAL 24 HOUR
)
"""


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest arrival per key into a copy of silver and return the table with each row's change type."""
    workspace = Workspace(spark, data_dir)
    silver = workspace.silver_copy()
    arrivals = workspace.read(ARRIVALS)
    apply_corrections(arrivals, silver)

    # Compare only the date partitions covered by the arrivals, since no others can have changed.
    date_scope = Footprint.of(with_event_date(arrivals), "event_date")
    merged = silver.read(spark)
    diff = with_change_type(
        date_scope.restrict(merged),
        date_scope.restrict(workspace.read(SILVER)),
        SILVER_KEY,
    )
    return diff.unionByName(
        date_scope.exclude(merged).withColumn("change", lit("unchanged"))
    )


UPSERT_LATEST_SQL = f"""
WITH {sql.ARRIVALS}, {sql.SILVER},
latest AS (
    FROM valid_arrivals
    QUALIFY row_number() OVER (PARTITION BY event_id, event_date ORDER BY batch_no DESC, arrival_id DESC) = 1
)
SELECT {sql.SILVER_COLUMNS}, 'unchanged' AS change FROM silver ANTI JOIN latest USING (event_id, event_date)
UNION ALL
SELECT latest.user_id, latest.event_type, latest.timestamp, event_id, event_date,
       CASE WHEN silver.timestamp IS NULL THEN 'inserted'
            WHEN latest.user_id IS DISTINCT FROM silver.user_id OR latest.event_type <> silver.event_type
                 OR latest.timestamp <> silver.timestamp THEN 'updated'
            ELSE 'unchanged' END
FROM latest LEFT JOIN silver USING (event_id, event_date)
"""


def partitioned_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch of arrivals to a new date-partitioned table and return it."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table(
        "arrivals", build_schema(ARRIVAL_SCHEMA, event_date=DateType()), "event_date"
    )
    table.create(spark)
    batches = workspace.recorded_batches()
    for batch_no in batches.batch_numbers:
        table.append_once(
            with_event_date(batches.read(batch_no)), BatchId("recorded", batch_no)
        )
    return table.read(spark)


PARTITIONED_APPEND_SQL = f"""
WITH {sql.ARRIVALS}
SELECT arrival_id, batch_no, make_timestamp(epoch_us(received_at)) AS received_at, {sql.SILVER_COLUMNS}
FROM arrivals
"""
