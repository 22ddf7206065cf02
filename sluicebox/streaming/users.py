"""Streaming views of user activity: sessions, profiles and click conversions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    session_window,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, TimestampType

from sluicebox.analytics.journeys import CONVERSION_WINDOW, find_converted_clicks
from sluicebox.functions.clock import (
    to_interval_string,
    period_number,
    period_start,
    utc_date,
)
from sluicebox.functions.predicates import has_user, is_type
from sluicebox.model import (
    CLICK,
    EVENT_ORDER,
    PURCHASE,
    SILVER_KEY,
    SILVER_SCHEMA,
    WATERMARK_DELAY,
    build_schema,
)
from sluicebox.operators.joins import prefilter_by_source_keys, find_unmatched_rows
from sluicebox.operators.lateness import is_behind_watermark
from sluicebox.operators.projection import with_pushdown_barrier
from sluicebox.operators.pruning import Footprint
from sluicebox.session import cached
from sluicebox.sinks.merge import read_partitions
from sluicebox.sources.table import BatchId, Table, open_table
from sluicebox.sources.versions import VersionedTable
from sluicebox.streaming.runner import Run, start_foreach_batch
from sluicebox.streaming.upserts import start_versioned_append
from sluicebox.streaming.watermarks import (
    WATERMARK_TIME_COLUMN,
    running_watermark,
    track_watermark,
    with_shifted_watermark,
)

SESSION_GAP = timedelta(minutes=10)
PROFILE_BUCKETS = 16

SESSION_SCHEMA = build_schema(
    user_id=IntegerType(),
    first_event=TimestampType(),
    last_event=TimestampType(),
    event_count=LongType(),
)

PROFILE_SCHEMA = build_schema(
    user_id=IntegerType(),
    first_seen=TimestampType(),
    last_seen=TimestampType(),
    event_count=LongType(),
    purchase_count=LongType(),
    last_event_type=StringType(),
)

CONVERSION_SCHEMA = build_schema(
    event_id=StringType(),
    event_date=DateType(),
    user_id=IntegerType(),
    click_time=TimestampType(),
    purchase_time=TimestampType(),
)


def profile_table(path: str, format: str = "parquet") -> VersionedTable:
    """Return the user profile table, partitioned by hash bucket. A user's current row has the highest `event_count`."""
    table = open_table(
        path, build_schema(PROFILE_SCHEMA, bucket=IntegerType()), ["bucket"], format
    )
    return VersionedTable(table, ("user_id",), "event_count")


def conversion_table(path: str, format: str = "parquet") -> VersionedTable:
    """Return the conversion table, partitioned by UTC click date. A click gets a new version if an earlier purchase arrives."""
    table = open_table(
        path, build_schema(CONVERSION_SCHEMA, day=DateType()), ["day"], format
    )
    return VersionedTable(table, SILVER_KEY, "purchase_time", versions_fall=True)


def start_closed_sessions(
    events: DataFrame,
    sessions: Table,
    run: Run,
    gap: timedelta = SESSION_GAP,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append each session once the watermark is `gap` past its last event, and evict it from the state.

    Events without a user advance the watermark but belong to no session.
    """
    sessions.create(events.sparkSession)
    is_session_event = has_user() & ~is_behind_watermark(
        running_watermark(events.sparkSession, delay, run)
    )
    # Evaluate the predicate once so the filter is not pushed below Spark's watermark, which must see all events.
    on_time_events = with_pushdown_barrier(
        with_shifted_watermark(events, delay), {"_counts": is_session_event}
    ).filter("_counts")
    closed_sessions = on_time_events.groupBy(
        "user_id", session_window(WATERMARK_TIME_COLUMN, to_interval_string(gap))
    ).agg(
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
        count("*").alias("event_count"),
    )

    def write_batch(sessions_and_timestamps: DataFrame, batch_id: BatchId) -> None:
        with cached(sessions_and_timestamps) as batch_df:
            track_watermark(batch_df, delay, run, batch_id)
            sessions.append_once(batch_df.filter(has_user()), batch_id)

    return start_foreach_batch(
        closed_sessions.unionByName(
            events.select("timestamp"), allowMissingColumns=True
        ),
        write_batch,
        run,
    )


def start_profiles(
    events: DataFrame,
    profiles: VersionedTable,
    run: Run,
    buckets: int = PROFILE_BUCKETS,
    fold_every: int = 100,
) -> StreamingQuery:
    """Incrementally update a `profile_table`. `buckets` must not change during the table's lifetime.

    Each batch writes only the users it contains. Compaction removes their superseded rows every `fold_every` batches.
    """
    profile_updates = (
        events.filter(has_user())
        .groupBy("user_id")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            count("*").alias("event_count"),
            count_if(is_type(PURCHASE)).alias("purchase_count"),
            max_by("event_type", struct(*EVENT_ORDER)).alias("last_event_type"),
        )
        .withColumn("bucket", pmod(xxhash64("user_id"), lit(buckets)).cast("int"))
    )
    return start_versioned_append(profile_updates, profiles, run, fold_every)


def start_click_conversions(
    events: DataFrame,
    conversions: VersionedTable,
    run: Run,
    horizon: timedelta = CONVERSION_WINDOW,
) -> StreamingQuery:
    """Incrementally update a `conversion_table`, handling out-of-order clicks and purchases.

    A stream-stream join would pair each click of a highly active user with every nearby purchase. Instead, both are
    stored by day in the checkpoint, and matches are recomputed only for a batch's users, around its event times.
    """
    history = Table(
        f"{run.checkpoint}/history",
        build_schema(SILVER_SCHEMA, day=DateType()),
        ("day",),
    )
    for table in (history, conversions.stored):
        table.create(events.sparkSession)
    # A click and its purchase fall in the same or adjacent time slots.
    slot = period_number("timestamp", horizon)
    join_keys = ["user_id", "slot"]

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        history.append_once(batch_df, batch_id)
        with cached(
            batch_df.select(
                "user_id", explode(sequence(slot - 1, slot + 1)).alias("slot")
            ).distinct()
        ) as affected_slots:
            start_date, end_date = (
                utc_date(period_start(col("slot") + offset, horizon))
                for offset in (0, 1)
            )
            affected_days = Footprint.of(
                affected_slots.select(
                    explode(sequence(start_date, end_date)).alias("day")
                ),
                "day",
            )
            candidate_events = prefilter_by_source_keys(
                read_partitions(affected_days, history).withColumn("slot", slot),
                affected_slots,
                join_keys,
                affected_days.row_count,
            )
            converted_clicks = find_converted_clicks(
                candidate_events.join(affected_slots, join_keys, "left_semi"), horizon
            )
            new_conversions = find_unmatched_rows(
                converted_clicks,
                read_partitions(affected_days, conversions.stored),
                [*SILVER_KEY, "purchase_time"],
            )
            conversions.stored.append(
                new_conversions.withColumn("day", utc_date("click_time"))
            )

    clicks_and_purchases = events.filter(
        has_user() & (is_type(CLICK) | is_type(PURCHASE))
    )
    return start_foreach_batch(
        clicks_and_purchases.withColumn("day", utc_date("timestamp")), write_batch, run
    )
