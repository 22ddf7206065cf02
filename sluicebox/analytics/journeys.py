"""User journey analytics: sessionization, event transitions, funnels and attribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    min_by,
    sequence,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from sluicebox.functions.clock import SECOND, to_micros, period_number, shift_timestamp
from sluicebox.functions.predicates import has_user, is_type
from sluicebox.model import (
    CLICK,
    EVENT_ORDER,
    PURCHASE,
    SILVER_KEY,
    SILVER_SCHEMA,
    VIEW,
    VISIT_GAP,
)
from sluicebox.operators.sequences import match_as_of, with_next_row
from sluicebox.session import materialize

ATTRIBUTION_WINDOW = timedelta(hours=24)
CONVERSION_WINDOW = timedelta(minutes=10)

_FUNNEL_SALT_BUCKETS = 64


def sessions(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Return each user's sessions, numbered chronologically. Inactivity longer than `gap` starts a new session.

    Events in the same time bucket of length `gap` always share a session. They are pre-aggregated, so the window
    that detects session boundaries processes one row per user and bucket, regardless of event volume.
    """
    time_buckets = (
        events.filter(has_user())
        .groupBy("user_id", period_number("timestamp", gap).alias("period"))
        .agg(
            F.min("timestamp").alias("first_event"),
            F.max("timestamp").alias("last_event"),
            count("*").alias("event_count"),
            count_if(is_type(PURCHASE)).alias("purchase_count"),
            min_by("event_type", struct(*EVENT_ORDER)).alias("entry_type"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    is_new_session = col("first_event") > shift_timestamp(
        lag("last_event").over(user_window), gap
    )
    return (
        time_buckets.withColumn("follows_pause", is_new_session)
        .withColumn(
            "session_no", (count_if("follows_pause").over(user_window) + 1).cast("int")
        )
        .groupBy("user_id", "session_no")
        .agg(
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
            F.sum("event_count").alias("event_count"),
            F.sum("purchase_count").alias("purchase_count"),
            min_by("entry_type", "period").alias("entry_type"),
        )
    )


def count_transitions(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Compute the count and mean elapsed time of transitions between event types within `gap`.

    Rows with a null `to_type` count the events that end a session.
    """
    event_pairs = with_next_row(
        events.filter(has_user()), ["user_id"], EVENT_ORDER, ["timestamp", "event_type"]
    )
    elapsed_micros = unix_micros("next.timestamp") - unix_micros("timestamp")
    to_type = when(elapsed_micros <= to_micros(gap), col("next.event_type"))
    return event_pairs.groupBy(
        col("event_type").alias("from_type"), to_type.alias("to_type")
    ).agg(
        count("*").alias("transition_count"),
        (avg(elapsed_micros) / to_micros(SECOND)).alias("mean_gap_seconds"),
    )


def transitions(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Return within-session transitions, each with its share of all transitions from the same event type."""
    transition_counts = materialize(
        count_transitions(events, gap).filter(col("to_type").isNotNull())
    )
    totals = transition_counts.groupBy("from_type").agg(
        F.sum("transition_count").alias("total")
    )
    share = (col("transition_count") / col("total")).alias("share")
    return transition_counts.join(totals, "from_type").select(
        "from_type", "to_type", "transition_count", share, "mean_gap_seconds"
    )


def attributed_purchases(
    events: DataFrame, horizon: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return every purchase, attributed to the user's last click within the preceding `horizon`, if any."""
    purchases = match_as_of(
        _filter_clicks_and_purchases(events),
        keys=["user_id"],
        position=unix_micros("timestamp"),
        is_probe=is_type(PURCHASE),
        carry=["event_id", "timestamp"],
        within=to_micros(horizon),
    )
    return purchases.select(
        *SILVER_KEY,
        "user_id",
        col("timestamp").alias("purchase_time"),
        col("match.event_id").alias("click_id"),
        col("match.timestamp").alias("click_time"),
    )


def find_converted_clicks(
    events: DataFrame, horizon: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Return clicks followed by a purchase from the same user within `horizon`, with the first purchase's time."""
    # Negating the timestamp makes the backward as-of join find the first purchase after each click.
    clicks = match_as_of(
        _filter_clicks_and_purchases(events),
        keys=["user_id"],
        position=-unix_micros("timestamp"),
        is_probe=is_type(CLICK),
        carry=["timestamp"],
        within=to_micros(horizon),
    )
    return clicks.filter(col("match").isNotNull()).select(
        *SILVER_KEY,
        "user_id",
        col("timestamp").alias("click_time"),
        col("match.timestamp").alias("purchase_time"),
    )


def daily_funnel(events: DataFrame) -> DataFrame:
    """Count users at each stage of the view -> click -> purchase funnel per event date.

    A buyer must have a click between their first view and last purchase. The first and last click times
    resolve this for most users; only unresolved users are joined to their individual clicks.
    """
    user_day_keys = ["event_date", "user_id"]
    events = events.filter(has_user() & col("event_date").isNotNull())

    def timestamp_if_type(event_type: str) -> Column:
        return when(is_type(event_type), col("timestamp"))

    def is_between_view_and_purchase(timestamp_col: str) -> Column:
        return col(timestamp_col).between(col("first_view"), col("last_purchase"))

    viewers = (
        events.groupBy(user_day_keys)
        .agg(
            F.min(timestamp_if_type(VIEW)).alias("first_view"),
            F.min(timestamp_if_type(CLICK)).alias("first_click"),
            F.max(timestamp_if_type(CLICK)).alias("last_click"),
            F.max(timestamp_if_type(PURCHASE)).alias("last_purchase"),
        )
        .filter(col("first_view").isNotNull())
    )
    base_counts = viewers.groupBy("event_date").agg(
        count("*").alias("viewers"),
        count_if(col("last_click") >= col("first_view")).alias("clickers"),
        count_if(
            is_between_view_and_purchase("first_click")
            | is_between_view_and_purchase("last_click")
        ).alias("buyers"),
    )

    # Salt clicks by input partition ID to spread skewed join keys, such as shared accounts, across tasks.
    clicks_straddle_range = (col("first_click") < col("first_view")) & (
        col("last_click") > col("last_purchase")
    )
    unresolved_viewers = viewers.filter(
        clicks_straddle_range & (col("first_view") <= col("last_purchase"))
    )
    salted_viewers = unresolved_viewers.withColumn(
        "salt", explode(sequence(lit(0), lit(_FUNNEL_SALT_BUCKETS - 1)))
    )
    clicks = events.filter(is_type(CLICK)).select(*user_day_keys, "timestamp")
    additional_buyers = (
        clicks.withColumn("salt", spark_partition_id() % _FUNNEL_SALT_BUCKETS)
        .join(salted_viewers, [*user_day_keys, "salt"])
        .filter(is_between_view_and_purchase("timestamp"))
        .groupBy("event_date")
        .agg(count_distinct("user_id").alias("confirmed"))
    )

    buyers = col("buyers") + zeroifnull("confirmed")
    return base_counts.join(additional_buyers, "event_date", "left").select(
        "event_date",
        "viewers",
        "clickers",
        buyers.alias("buyers"),
        (buyers / col("viewers")).alias("conversion"),
    )


def _filter_clicks_and_purchases(events: DataFrame) -> DataFrame:
    return events.filter(is_type(CLICK) | is_type(PURCHASE)).select(SILVER_SCHEMA.names)
