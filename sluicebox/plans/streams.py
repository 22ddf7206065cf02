"""Plans that run the stateful streaming jobs against recorded traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType

from sluicebox.model import (
    ARRIVAL_SCHEMA,
    EVENT_SCHEMA,
    GOLD_SCHEMA,
    WATERMARK_DELAY,
    build_schema,
)
from sluicebox.plans import sql
from sluicebox.plans.workspace import SILVER, Workspace
from sluicebox.sources.layers import gold_table
from sluicebox.sources.table import BatchId
from sluicebox.streaming import users
from sluicebox.streaming.dedup import DedupBatch, start_bounded_dedup, start_dedup
from sluicebox.streaming.gold import start_finalized_counts, start_counts
from sluicebox.streaming.progress import REPORT_SCHEMA, start_batch_report
from sluicebox.streaming.quarantine import (
    QUARANTINED_ARRIVAL_SCHEMA,
    LATE_SCHEMA,
    start_clock_skew_guard,
    start_late_split,
)
from sluicebox.streaming.runner import await_completion
from sluicebox.streaming.sliding import SLIDING_SCHEMA, start_sliding_counts

_EMITTED_SCHEMA = build_schema(build_schema(batch_no=IntegerType()), EVENT_SCHEMA)

_COUNTED_ARRIVALS = f"""{sql.WATERMARKED},
counted AS (
    FROM (SELECT *, {sql.WINDOW_COLUMNS} FROM watermarked) WHERE watermark IS NULL OR window_end > watermark
)"""


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by event id, returning each event with the first batch that contained a valid row for it."""
    workspace = Workspace(spark, data_dir)
    emitted_table = workspace.table("emitted", _EMITTED_SCHEMA)
    emitted_table.create(spark)
    workspace.replay_valid(
        lambda events_df, run: start_dedup(events_df, emitted_table.append_once, run)
    )
    return emitted_table.read(spark)


STREAM_DEDUP_SQL = f"""
WITH {sql.ARRIVALS}
SELECT batch_no, user_id, event_type, timestamp, event_id FROM valid_arrivals {sql.FIRST_ARRIVAL}
"""


def stream_dedup_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events with bounded state, evicting ids that fall behind the watermark."""
    workspace = Workspace(spark, data_dir)
    emitted_table = workspace.table("emitted", _EMITTED_SCHEMA)
    emitted_table.create(spark)

    def write_batch(dedup_batch: DedupBatch, batch_id: BatchId) -> None:
        emitted_table.append_once(dedup_batch.firsts, batch_id)

    workspace.replay_valid(
        lambda events_df, run: start_bounded_dedup(events_df, write_batch, run)
    )
    return emitted_table.read(spark)


STREAM_DEDUP_BOUNDED_SQL = f"""
WITH RECURSIVE {sql.DEDUP_WITHIN_WATERMARK}
SELECT batch_no, user_id, event_type, timestamp, event_id FROM emitted
"""


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split valid arrivals into on-time and late rows, and return the late rows with their batch's watermark."""
    workspace = Workspace(spark, data_dir)
    on_time_table = workspace.table("timely", ARRIVAL_SCHEMA)
    late_table = workspace.table("late", LATE_SCHEMA)
    workspace.replay_valid(
        lambda events_df, run: start_late_split(
            events_df, on_time_table, late_table, run
        )
    )
    return late_table.read(spark).select(
        "arrival_id", "batch_no", "event_id", "timestamp", "watermark"
    )


STREAM_LATE_ROWS_SQL = f"""
WITH {sql.WATERMARKED}
SELECT arrival_id, batch_no, event_id, timestamp, watermark FROM watermarked WHERE is_late
"""


def stream_future_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify arrivals as invalid, future, late or accepted, without letting clock skew advance the watermark."""
    workspace = Workspace(spark, data_dir)
    accepted_table = workspace.table("accepted", ARRIVAL_SCHEMA)
    quarantine_table = workspace.table("held", QUARANTINED_ARRIVAL_SCHEMA)
    workspace.replay(
        lambda arrivals_df, run: start_clock_skew_guard(
            arrivals_df, accepted_table, quarantine_table, run
        )
    )
    combined_df = (
        accepted_table.read(spark)
        .withColumn("status", lit("accepted"))
        .unionByName(quarantine_table.read(spark))
    )
    return combined_df.select("arrival_id", "batch_no", "status")


STREAM_FUTURE_GUARD_SQL = f"""
WITH {sql.ARRIVALS},
doubted AS (
    SELECT *, CASE WHEN NOT {sql.IS_VALID} THEN 'invalid'
                   WHEN epoch_us(timestamp) - epoch_us(received_at) > 600000000 THEN 'future' END AS doubt
    FROM arrivals
)
SELECT arrival_id, batch_no,
       coalesce(doubt, CASE WHEN timestamp <= (
           SELECT max(timestamp) - INTERVAL 10 MINUTE FROM doubted AS earlier
           WHERE earlier.batch_no < doubted.batch_no AND earlier.doubt IS NULL
       ) THEN 'late' ELSE 'accepted' END) AS status
FROM doubted
"""


def stream_counts_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of windows finalized by the watermark, each emitted exactly once."""
    workspace = Workspace(spark, data_dir)
    finalized_table = workspace.table("closed", GOLD_SCHEMA)
    workspace.replay_valid(
        lambda events_df, run: start_finalized_counts(events_df, finalized_table, run)
    )
    return finalized_table.read(spark)


STREAM_COUNTS_APPEND_SQL = f"""
WITH {_COUNTED_ARRIVALS}
SELECT window_start, window_end, event_type, count(*) AS event_count
FROM counted WHERE window_end <= {sql.FINAL_WATERMARK} GROUP BY ALL
"""


def stream_counts_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update gold counts with bounded state, including open windows and the last batch that changed each row."""
    workspace = Workspace(spark, data_dir)
    schema = build_schema(GOLD_SCHEMA, last_batch_no=IntegerType())
    counts_table = gold_table(workspace.path("gold"), schema=schema)
    workspace.replay_valid(
        lambda events_df, run: start_counts(
            events_df,
            counts_table,
            run,
            delay=WATERMARK_DELAY,
            last_batch_no=F.max("batch_no"),
        )
    )
    return counts_table.read(spark).select(schema.names)


STREAM_COUNTS_UPDATE_SQL = f"""
WITH {_COUNTED_ARRIVALS}
SELECT window_start, window_end, event_type, count(*) AS event_count, max(batch_no) AS last_batch_no
FROM counted GROUP BY ALL
"""


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users per event type in 1-hour windows that slide every 10 minutes."""
    workspace = Workspace(spark, data_dir)
    counts_table = gold_table(workspace.path("sliding"), schema=SLIDING_SCHEMA)
    await_completion(
        start_sliding_counts(
            workspace.stream(SILVER), counts_table, workspace.run(SILVER)
        )
    )
    return counts_table.read(spark).select(SLIDING_SCHEMA.names)


STREAM_SLIDING_COUNTS_SQL = f"""
WITH {sql.SILVER},
spread AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, timestamp) - to_minutes(unnest(range(0, 60, 10))) AS window_start
    FROM silver
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, event_type, count(*) AS event_count,
       count(DISTINCT user_id) AS user_count
FROM spread GROUP BY ALL
"""


def stream_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user sessions closed by the watermark."""
    workspace = Workspace(spark, data_dir)
    sessions_table = workspace.table("sessions", users.SESSION_SCHEMA)
    workspace.replay_valid(
        lambda events_df, run: users.start_closed_sessions(
            events_df, sessions_table, run
        )
    )
    return sessions_table.read(spark)


STREAM_CLOSED_SESSIONS_SQL = f"""
WITH {sql.WATERMARKED},
paused AS (
    SELECT user_id, timestamp,
           timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS pause
    FROM watermarked WHERE NOT is_late AND user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE) OVER (PARTITION BY user_id ORDER BY timestamp) AS n
    FROM paused
)
SELECT user_id, min(timestamp) AS first_event, max(timestamp) AS last_event, count(*) AS event_count
FROM numbered GROUP BY user_id, n HAVING last_event + INTERVAL 10 MINUTE <= {sql.FINAL_WATERMARK}
"""


def stream_click_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clicks followed by a purchase from the same user within 10 minutes."""
    workspace = Workspace(spark, data_dir)
    conversions_table = users.conversion_table(workspace.path("conversions"))
    await_completion(
        users.start_click_conversions(
            workspace.stream(SILVER), conversions_table, workspace.run(SILVER)
        )
    )
    return conversions_table.read(spark).select(users.CONVERSION_SCHEMA.names)


STREAM_CLICK_CONVERSION_SQL = f"""
WITH {sql.USER_EVENTS}
SELECT clicks.event_id, clicks.event_date, clicks.user_id, clicks.timestamp AS click_time,
       purchases.timestamp AS purchase_time
FROM (FROM user_events WHERE event_type = 'click') AS clicks
ASOF JOIN (FROM user_events WHERE event_type = 'purchase') AS purchases
    ON purchases.user_id = clicks.user_id AND clicks.timestamp <= purchases.timestamp
WHERE purchases.timestamp <= clicks.timestamp + INTERVAL 10 MINUTE
"""


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a running profile per user: first and last seen times, activity counts and latest event type."""
    workspace = Workspace(spark, data_dir)
    profiles_table = users.profile_table(workspace.path("profiles"))
    await_completion(
        users.start_profiles(
            workspace.stream(SILVER), profiles_table, workspace.run(SILVER)
        )
    )
    return profiles_table.read(spark).select(users.PROFILE_SCHEMA.names)


STREAM_USER_PROFILES_SQL = f"""
WITH {sql.USER_EVENTS}
SELECT user_id, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       last(event_type ORDER BY timestamp, event_id, event_date) AS last_event_type
FROM user_events GROUP BY user_id
"""


def stream_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's watermark and its invalid, late, duplicate and emitted row counts under the silver rules."""
    workspace = Workspace(spark, data_dir)
    report_table = workspace.table("report", REPORT_SCHEMA)
    workspace.replay(
        lambda arrivals_df, run: start_batch_report(arrivals_df, report_table, run)
    )
    return report_table.read(spark)


STREAM_BATCH_REPORT_SQL = f"""
WITH {sql.WATERMARKED},
emitted AS (SELECT arrival_id FROM watermarked WHERE NOT is_late {sql.FIRST_ARRIVAL}),
classed AS (
    SELECT batch_no, watermark,
           CASE WHEN NOT {sql.IS_VALID} THEN 'invalid' WHEN timestamp <= watermark THEN 'late'
                WHEN arrival_id IN (FROM emitted) THEN 'emitted' ELSE 'duplicate' END AS class
    FROM arrivals JOIN watermarks USING (batch_no)
)
SELECT batch_no, watermark, count(*) AS input_rows, count(*) FILTER (class = 'invalid') AS invalid_rows,
       count(*) FILTER (class = 'late') AS late_rows, count(*) FILTER (class = 'duplicate') AS duplicate_rows,
       count(*) FILTER (class = 'emitted') AS emitted_rows
FROM classed GROUP BY ALL
"""
