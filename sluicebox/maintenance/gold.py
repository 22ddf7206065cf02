"""Reconcile gold window counts with the underlying events.

Counts are always recomputed and overwritten, never incremented, so rerunning a job does not double count.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    zeroifnull,
)

from sluicebox.functions.clock import DAY, period_number
from sluicebox.functions.predicates import any_of
from sluicebox.model import (
    ARRIVAL_ORDER,
    EVENT_KEY,
    EVENT_SCHEMA,
    GOLD_KEY,
    SILVER_KEY,
    WATERMARK_DELAY,
    WINDOW,
)
from sluicebox.operators.dedup import first_per_key
from sluicebox.operators.joins import broadcast_if_small, find_unmatched_rows
from sluicebox.operators.lateness import is_late_for_delay, with_prior_max_event_time
from sluicebox.operators.parsing import with_event_date
from sluicebox.operators.pruning import Footprint
from sluicebox.operators.quality import is_valid
from sluicebox.operators.windows import (
    build_count_history,
    get_current_counts,
    count_by_window,
)
from sluicebox.session import cached, materialize
from sluicebox.sinks.merge import (
    insert_if_absent,
    overwrite_partitions,
    read_affected_partitions,
    read_partitions,
    upsert,
)
from sluicebox.sources.files import Location
from sluicebox.sources.layers import GOLD_PARTITION, with_gold_partition
from sluicebox.sources.table import Table

# Keeps the scan filter short: beyond this limit, days share a time range. The ranges are only used for pruning.
_MAX_TIME_RANGES = 64


def publish_current_counts(
    spark: SparkSession, count_log: Table, reporting: Table
) -> None:
    """Overwrite the reporting table with the current count per window and event type from the count log."""
    _require_disjoint_paths(spark, reporting, count_log)
    reporting.overwrite(get_current_counts(count_log.read(spark)))


def publish_count_history(
    spark: SparkSession, count_log: Table, history: Table
) -> None:
    """Overwrite a `GOLD_HISTORY_SCHEMA` table with `build_count_history` applied to a log of unnumbered snapshots."""
    _require_disjoint_paths(spark, history, count_log)
    history.overwrite(build_count_history(count_log.read(spark)))


def recompute_counts(
    events: DataFrame, gold: Table, window_duration: timedelta = WINDOW
) -> None:
    """Count events per window and upsert the counts into gold. Windows with no input events are left unchanged."""
    upsert(
        with_gold_partition(count_by_window(events, window_duration)), gold, GOLD_KEY
    )


def refresh_counts(
    merged_events: DataFrame,
    silver: Table,
    gold: Table,
    window_duration: timedelta = WINDOW,
) -> DataFrame:
    """Recompute the gold counts affected by events just merged into silver, and return the changed rows.

    The result adds `previous_count` and `added_count` to gold's columns. Because the counts come from
    silver, this also recovers from a run that failed between the merge and the refresh.
    """
    affected = materialize(
        with_gold_partition(
            count_by_window(merged_events.filter(is_valid()), window_duration)
        )
    )
    counts = _recompute_affected_counts(
        affected, silver.read(merged_events.sparkSession), window_duration
    )
    existing = read_affected_partitions(affected, gold).select(
        *GOLD_KEY, col("event_count").alias("previous_count")
    )
    previous_count = zeroifnull("previous_count")
    deltas = counts.join(existing, list(GOLD_KEY), "left").select(
        *GOLD_KEY,
        previous_count.alias("previous_count"),
        (col("event_count") - previous_count).alias("added_count"),
        "event_count",
    )
    changes = materialize(deltas.filter(col("added_count") != 0))
    upsert(with_gold_partition(changes), gold, GOLD_KEY)
    return changes


def retract_users(
    users: DataFrame, silver: Table, gold: Table, window_duration: timedelta = WINDOW
) -> None:
    """Delete the events for the given `user_id` values from silver and remove them from the gold counts.

    Gold is updated first, while silver still identifies the affected counts, so an interrupted run can be completed
    by rerunning it. Any stream reading from silver must be rebuilt afterwards.
    """
    events = silver.read(users.sparkSession)
    users = broadcast_if_small(materialize(users.select("user_id").distinct()))
    retracted, remaining = (
        events.join(users, "user_id", how) for how in ("left_semi", "left_anti")
    )
    affected = materialize(
        with_gold_partition(
            count_by_window(retracted, window_duration, by=("event_type", "event_date"))
        )
    )

    partitions = Footprint.of(affected, GOLD_PARTITION)
    unaffected = find_unmatched_rows(
        read_partitions(partitions, gold), affected, GOLD_KEY
    )
    overwrite_partitions(
        unaffected.unionByName(
            with_gold_partition(
                _recompute_affected_counts(affected, remaining, window_duration)
            )
        ),
        gold,
        partitions.restrict,
    )
    overwrite_partitions(
        remaining, silver, Footprint.of(affected, "event_date").restrict
    )


def correct_for_late_events(
    arrivals: DataFrame,
    recovered: Table,
    gold: Table,
    watermark_delay: timedelta = WATERMARK_DELAY,
    window_duration: timedelta = WINDOW,
) -> None:
    """Store the events whose valid arrivals were all late, and upsert counts that include them into gold.

    If the gold schema declares `live_count` and `recovered_count`, that breakdown is written too.
    """
    # On-time rows sort first, so an id is recovered only if it has no on-time arrival.
    order_by = ("is_late", *ARRIVAL_ORDER)
    flagged = with_prior_max_event_time(arrivals).withColumn(
        "is_late", is_late_for_delay(watermark_delay)
    )
    with cached(
        first_per_key(
            flagged.select(*order_by, *EVENT_SCHEMA.names), EVENT_KEY, order_by
        )
    ) as events:
        insert_if_absent(
            with_event_date(events.filter("is_late")), recovered, SILVER_KEY
        )
        breakdown = {
            "live_count": count_if(~col("is_late")),
            "recovered_count": count_if("is_late"),
        }
        upsert(
            with_gold_partition(count_by_window(events, window_duration, **breakdown)),
            gold,
            GOLD_KEY,
        )


def _recompute_affected_counts(
    affected: DataFrame, events: DataFrame, window_duration: timedelta
) -> DataFrame:
    """Count `events` for only the windows and event types in `affected`.

    The scan is pruned by timestamp rather than `event_date`, so rows dated in a local time zone are still counted.
    """
    start = unix_seconds("window_start")
    end = unix_seconds("window_end")
    event_time = col("timestamp")
    day_buckets = affected.groupBy(
        pmod(period_number("window_start", DAY), lit(_MAX_TIME_RANGES))
    )
    time_filter = any_of(
        (event_time >= timestamp_seconds(lit(range_start)))
        & (event_time < timestamp_seconds(lit(range_end)))
        for _, range_start, range_end in day_buckets.agg(
            F.min(start), F.max(end)
        ).collect()
    )
    return count_by_window(events.filter(time_filter), window_duration).join(
        affected, list(GOLD_KEY), "left_semi"
    )


def _require_disjoint_paths(spark: SparkSession, target: Table, source: Table) -> None:
    if Location(spark, target.path).overlaps(Location(spark, source.path)):
        raise ValueError(f"{target.path} must lie apart from {source.path}")
