"""Tests for reports with handcrafted boundary values and non-default settings."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from sluicebox.analytics import engagement, journeys, traffic
from sluicebox.functions.clock import period_number
from sluicebox.model import SILVER_SCHEMA
from sluicebox.sources.layers import gold_table
from sluicebox.streaming.runner import await_completion
from sluicebox.streaming.sliding import SLIDING_SCHEMA, start_sliding_counts
from tests.support import (
    FileStreamSource,
    at,
    make_df,
    collect_multiset,
    make_silver_row,
)

TICK = timedelta(microseconds=1)


def make_events_df(spark, *events):
    """Build a silver DataFrame from (timestamp, event_type, user_id) tuples."""
    return make_df(
        spark,
        [make_silver_row(str(i), *event) for i, event in enumerate(events)],
        SILVER_SCHEMA,
    )


def test_session_ends_only_when_gap_is_exceeded(spark):
    sessions_df = journeys.sessions(
        make_events_df(
            spark, (at(-15), "click"), (at(15), "purchase"), (at(45) + TICK, "view")
        )
    )
    assert set(
        collect_multiset(
            sessions_df, "session_no", "event_count", "purchase_count", "entry_type"
        )
    ) == {
        (1, 2, 1, "click"),
        (2, 1, 0, "view"),
    }


def test_click_attribution_window_is_exactly_one_day(spark):
    purchases = [
        (timestamp, "purchase")
        for timestamp in (at() - TICK, at(), at(days=1), at(days=1) + TICK)
    ]
    attributed_df = journeys.attributed_purchases(
        make_events_df(spark, *purchases, (at(), "click"), (at(), "click"))
    )
    assert set(collect_multiset(attributed_df, "event_id", "click_id")) == {
        ("0", None),
        ("1", "5"),
        ("2", "5"),
        ("3", None),
    }


@pytest.mark.parametrize(
    ("visit", "counts"),
    [
        ("click view click purchase click", (1, 1, 1)),
        ("click view purchase click", (1, 1, 0)),
        ("click view purchase", (1, 0, 0)),
    ],
)
def test_funnel_requires_click_between_view_and_purchase(spark, visit, counts):
    funnel_df = journeys.daily_funnel(
        make_events_df(
            spark,
            *[
                (at(minute), event_type)
                for minute, event_type in enumerate(visit.split())
            ]
        )
    )
    assert collect_multiset(funnel_df, "viewers", "clickers", "buyers") == {counts: 1}


def test_hourly_count_at_exactly_three_standard_deviations_is_normal(spark):
    # The baseline has a mean of 5 and a sample standard deviation of 1.
    baseline = [4, 4, 4, 5, 6, 6, 6]
    verdict_by_count = {1: "drop", 2: "normal", 8: "normal", 9: "spike"}
    events = [
        (at(60 * hour, day),)
        for hour, last_day_count in enumerate(verdict_by_count)
        for day, count in enumerate([*baseline, last_day_count])
        for _ in range(count)
    ]
    actual = collect_multiset(
        traffic.hourly_anomalies(make_events_df(spark, *events)),
        "event_count",
        "verdict",
    )
    assert actual == Counter([*verdict_by_count.items(), *[(0, "normal")] * 20])


def test_days_without_events_count_toward_rolling_window(spark):
    events = [
        (at(days=day), "view", user_id)
        for day, user_id in [(0, 1), (0, 2), (2, 2), (3, 3)]
    ]
    rolling_df = engagement.rolling_users(make_events_df(spark, *events), spans=(2, 3))
    assert set(collect_multiset(rolling_df, "event_date", "users_2d", "users_3d")) == {
        (at(days=0).date(), 2, 2),
        (at(days=2).date(), 1, 2),
        (at(days=3).date(), 2, 2),
    }


@pytest.mark.parametrize("length", [5, 25])
def test_sliding_window_length_can_be_any_multiple_of_slide(
    spark, tmp_path, run, length
):
    source = FileStreamSource(spark, tmp_path / "feed", SILVER_SCHEMA)
    table = gold_table(str(tmp_path / "table"), schema=SLIDING_SCHEMA)
    events = [(minute * 7 % 60, [1, 2, None][minute % 3]) for minute in range(40)]
    for batch in (events[:20], events[20:]):
        source.add(
            [
                make_silver_row("", at(minute), user_id=user_id)
                for minute, user_id in batch
            ]
        )
        await_completion(
            start_sliding_counts(
                source.stream,
                table,
                run,
                timedelta(minutes=length),
                timedelta(minutes=5),
            )
        )

    users_by_window = defaultdict(list)
    for start in range(-length, 60, 5):
        for minute, user_id in events:
            if start <= minute < start + length:
                users_by_window[start].append(user_id)
    assert collect_multiset(table.read(spark), *SLIDING_SCHEMA.names) == Counter(
        (
            at(start),
            at(start + length),
            "view",
            len(user_ids),
            len(set(user_ids) - {None}),
        )
        for start, user_ids in users_by_window.items()
    )


@pytest.mark.parametrize("seconds", [0, -60, 1.5])
def test_period_must_be_positive_whole_seconds(spark, seconds):
    with pytest.raises(ValueError, match="whole number of seconds"):
        period_number("timestamp", timedelta(seconds=seconds))
