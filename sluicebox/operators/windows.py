"""Time window aggregations."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    zeroifnull,
)

from sluicebox.functions.clock import (
    DAY,
    floor_div,
    shift_timestamp,
    truncate_timestamp,
)
from sluicebox.model import GOLD_KEY, WINDOW
from sluicebox.session import materialize


def count_by_window(
    events: DataFrame,
    duration: timedelta = WINDOW,
    by: Sequence[str] = ("event_type",),
    **extras: Column,
) -> DataFrame:
    """Count events per epoch-aligned tumbling window and `by` columns. Supports batch and streaming.

    Window starts are inclusive and ends are exclusive. `extras` are additional aggregates.
    """
    aggregates = [
        count("*").alias("event_count"),
        *[column.alias(name) for name, column in extras.items()],
    ]
    counts_df = events.groupBy(
        truncate_timestamp("timestamp", duration).alias("window_start"), *by
    ).agg(*aggregates)
    window_end = shift_timestamp("window_start", duration).alias("window_end")
    return counts_df.select("window_start", window_end, *by, "event_count", *extras)


def get_current_counts(log_df: DataFrame) -> DataFrame:
    """Return the latest logged count per window and event type. Counts never decrease, so this is the maximum."""
    return log_df.groupBy(*GOLD_KEY).agg(F.max("event_count").alias("event_count"))


def build_count_history(log_df: DataFrame) -> DataFrame:
    """Derive `first_snapshot` and `last_snapshot` for each distinct count in a log of complete, unnumbered snapshots.

    Counts never decrease and groups are never removed, so a group's n rows, sorted by count, map to the last n snapshots.
    """
    runs_df = materialize(
        log_df.groupBy(*GOLD_KEY, "event_count").agg(count("*").alias("repeats"))
    )
    snapshot_count = (
        runs_df.groupBy(*GOLD_KEY)
        .agg(F.sum("repeats").alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
        or 0
    )
    first_snapshot = (
        snapshot_count
        + 1
        - F.sum("repeats").over(
            Window.partitionBy(*GOLD_KEY).orderBy(desc("event_count"))
        )
    )
    return runs_df.withColumns(
        {
            "first_snapshot": first_snapshot,
            "last_snapshot": first_snapshot + col("repeats") - 1,
        }
    ).drop("repeats")


def fill_missing_periods(counts_df: DataFrame, duration: timedelta) -> DataFrame:
    """Zero-fill the missing periods of each day that has at least one row.

    `counts_df` has one row per `period`, a `period_number` for `duration`; its other columns are counts. The
    result also includes the epoch `day` of each period.
    """
    if DAY % duration:
        raise ValueError(f"a day is no whole number of periods of {duration}")
    periods_per_day = DAY // duration
    measures = [name for name in counts_df.columns if name != "period"]
    daily_df = counts_df.groupBy(
        floor_div(col("period"), periods_per_day).alias("day")
    ).agg(
        map_from_entries(collect_list(struct("period", struct(*measures)))).alias(
            "present"
        )
    )
    first_period = col("day") * periods_per_day
    periods_df = daily_df.select(
        "day",
        "present",
        explode(sequence(first_period, first_period + (periods_per_day - 1))).alias(
            "period"
        ),
    )
    period_counts = try_element_at("present", "period")
    return periods_df.select(
        "day",
        "period",
        *[zeroifnull(period_counts[name]).alias(name) for name in measures],
    )


def explode_grains(period_starts: Mapping[str, Column]) -> Column:
    """Return a generator expression that emits one row per rollup grain, with `grain` and `period_start`."""
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return inline(array(*periods))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per group, ranked in `place`. Each task keeps only its top rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)
