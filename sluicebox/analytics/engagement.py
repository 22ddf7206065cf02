"""User engagement metrics: active users, activity volume and retention.

Each report first aggregates events to one row per user and day. Subsequent window functions therefore process
at most one row per user per day, regardless of that user's event volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    sequence,
    trunc,
    try_divide,
    unix_date,
    when,
)

from sluicebox.functions.predicates import (
    TYPE_COUNT_COLUMNS,
    has_user,
    type_count_aggregates,
)
from sluicebox.operators.windows import explode_grains, top_per_group

# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14


def aggregate_daily_user_activity(events: DataFrame) -> DataFrame:
    """Count events per user and event date, in total and for each known event type."""
    return events.groupBy("user_id", "event_date").agg(
        count("*").alias("event_count"), *type_count_aggregates()
    )


def kpis(events: DataFrame) -> DataFrame:
    """Compute daily KPIs: event counts by type, active users, new users, buyers, and click and purchase rates."""
    is_first_day = col("event_date") == F.min("event_date").over(
        Window.partitionBy("user_id")
    )
    daily_metrics = (
        aggregate_daily_user_activity(events)
        .withColumn("is_first_day", is_first_day)
        .groupBy("event_date")
        .agg(
            *[F.sum(name).alias(name) for name in TYPE_COUNT_COLUMNS],
            count("user_id").alias("active_users"),
            count_if(has_user() & col("is_first_day")).alias("new_users"),
            count_if(has_user() & (col("purchase_count") > 0)).alias("buyers"),
        )
    )
    return daily_metrics.withColumns(
        {
            "click_rate": try_divide("click_count", "view_count"),
            "purchase_rate": try_divide("purchase_count", "click_count"),
        }
    )


def top_users(events: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's most active users and their share of that day's events, breaking ties by lowest user ID."""
    order = [desc("event_count"), asc("user_id")]
    ranked = top_per_group(
        aggregate_daily_user_activity(events.filter(has_user())),
        ["event_date"],
        order,
        places,
    )
    totals = events.groupBy("event_date").agg(count("*").alias("day_count"))
    day_share = (col("event_count") / col("day_count")).alias("day_share")
    return ranked.join(totals, "event_date").select(
        "event_date", "place", "user_id", "event_count", day_share
    )


def rolling_users(events: DataFrame, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Compute exact distinct users over rolling windows of `spans` days, plus stickiness (shortest / longest).

    Counting each user only by their latest active date reduces distinct counts to sums. Rows are exploded
    across subsequent dates only after the user ID has been aggregated away.
    """
    min_span, max_span = min(spans), max(spans)
    next_active_date = lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    days_as_latest = least(
        datediff(next_active_date, "event_date"), lit(max_span)
    ).alias("stays_latest")
    user_counts = (
        _distinct_user_dates(events)
        .select("event_date", days_as_latest)
        .groupBy("event_date", "stays_latest")
        .count()
    )
    counts_by_age = user_counts.withColumn(
        "age", explode(sequence(lit(0), col("stays_latest") - 1))
    )
    rolling_counts = counts_by_age.groupBy(
        date_add("event_date", "age").alias("event_date")
    ).agg(
        F.min("age").alias("least_age"),
        *[
            F.sum(when(col("age") < span, col("count"))).alias(f"users_{span}d")
            for span in spans
        ],
    )
    stickiness = col(f"users_{min_span}d") / col(f"users_{max_span}d")
    return (
        rolling_counts.filter(col("least_age") == 0)
        .drop("least_age")
        .withColumn("stickiness", stickiness)
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts defined by each user's first active date."""
    cohort_date = F.min("event_date").over(Window.partitionBy("user_id"))
    cohort_activity = (
        _distinct_user_dates(events)
        .withColumn("cohort_date", cohort_date)
        .groupBy(
            "cohort_date", datediff("event_date", "cohort_date").alias("days_since")
        )
        .agg(count("*").alias("active_users"))
    )
    # Every cohort member is active on day 0, so the cohort size equals the maximum active user count.
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_date"))
    )
    return with_cohort_size.withColumn(
        "retention", col("active_users") / col("cohort_size")
    )


def daily_features(events: DataFrame) -> DataFrame:
    """Compute point-in-time user features as of the end of each active day, without leaking future events."""
    user_window = Window.partitionBy("user_id").orderBy("day")
    window_7d = user_window.rangeBetween(-6, 0)
    cumulative_window = user_window.rangeBetween(Window.unboundedPreceding, 0)
    last_purchase_day = F.max(when(col("purchase_count") > 0, col("day"))).over(
        cumulative_window
    )
    daily_activity = aggregate_daily_user_activity(
        events.filter(has_user())
    ).withColumn("day", unix_date("event_date"))
    return daily_activity.select(
        "user_id",
        "event_date",
        F.sum("view_count").over(window_7d).alias("views_7d"),
        F.sum("click_count").over(window_7d).alias("clicks_7d"),
        F.sum("purchase_count").over(window_7d).alias("purchases_7d"),
        count("*").over(window_7d).cast("int").alias("active_days_7d"),
        F.sum("event_count").over(cumulative_window).alias("events_to_date"),
        (col("day") - last_purchase_day).alias("days_since_purchase"),
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Compute a daily event count and HyperLogLog sketch of user IDs, excluding anonymous events."""
    sketch = hll_sketch_agg("user_id", SKETCH_LG_CONFIG_K).alias("users")
    return (
        events.filter(has_user())
        .groupBy("event_date")
        .agg(count("*").alias("event_count"), sketch)
    )


def estimate_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, per week (starting Monday) and overall by merging `daily_user_sketches`."""
    period_starts = {
        "day": col("event_date"),
        "week": trunc("event_date", "week"),
        "all": lit(None).cast("date"),
    }
    return (
        sketches.select(explode_grains(period_starts), "event_count", "users")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def _distinct_user_dates(events: DataFrame) -> DataFrame:
    return events.filter(has_user()).select("user_id", "event_date").distinct()
