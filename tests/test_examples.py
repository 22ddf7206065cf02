"""Tests that run plans on small inputs and compare the output with hand-computed results."""

from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from sluicebox.plans.catalogue import PLANS
from sluicebox.plans.workspace import ARRIVALS, BRONZE, GOLD_LOG, SILVER
from tests.support import (
    make_arrival,
    at,
    make_message,
    make_payload,
    collect_multiset,
    make_silver_row,
    to_arrow,
)

TICK = timedelta(microseconds=1)
# The second batch's watermark, which is not aligned to a millisecond boundary.
LIMIT = at(10) + 500 * TICK
DAY_0, DAY_1, DAY_7 = (at(days=days).date() for days in (0, 1, 7))

TABLES = {
    ARRIVALS: [
        make_arrival(1, 0, "newest", LIMIT + timedelta(minutes=10)),
        make_arrival(2, 0, "typeless", at(90), event_type=None),
        make_arrival(3, 2, "on the limit", LIMIT, user_id=2),
        make_arrival(4, 2, "just after", LIMIT + TICK, user_id=3),
        make_arrival(5, 2, "newest", at(16), user_id=None),
        (6, 2, at(30), 4, "view", at(60), "fast"),
    ],
    SILVER: [
        make_silver_row("a", at(0)),
        make_silver_row("b", at(5), user_id=None),
        make_silver_row("c", at(10), "click"),
        make_silver_row("d", at(-1, days=1), "purchase"),
        make_silver_row("e", at(days=1), "View", user_id=2),
        make_silver_row("f", at(days=1)),
        make_silver_row("g", at(days=7), "click"),
    ],
    BRONZE: [
        make_message(0, make_payload("a", at())),
        make_message(0, make_payload("a", at())),
        make_message(1, b"junk"),
        make_message(2, make_payload("a", at(days=1)), at(days=1)),
        make_message(3, make_payload("b", at(days=1)), at(days=1)),
    ],
    GOLD_LOG: [
        *((at(0), at(10), "view", count) for count in (2, 5, 5)),
        (at(60), at(70), "view", 1),
        *((at(60), at(70), "click", count) for count in (3, 4)),
    ],
}

EXPECTED = {
    "daily_kpis": [
        (DAY_0, 2, 1, 1, 1, 1, 1, 0.5, 1.0),
        (DAY_1, 1, 0, 0, 2, 1, 0, 0.0, None),
        (DAY_7, 0, 1, 0, 1, 0, 0, None, 0.0),
    ],
    "cohort_retention": [
        (DAY_0, 0, 1, 1, 1.0),
        (DAY_0, 1, 1, 1, 1.0),
        (DAY_0, 7, 1, 1, 1.0),
        (DAY_1, 0, 1, 1, 1.0),
    ],
    "user_daily_features": [
        (1, DAY_0, 1, 1, 1, 1, 3, 0),
        (1, DAY_1, 2, 1, 1, 2, 4, 1),
        (1, DAY_7, 1, 1, 0, 2, 5, 7),
        (2, DAY_1, 0, 0, 0, 1, 1, None),
    ],
    "gold_rollup": [
        *[("hour", at(0), "view", 5), ("hour", at(0), None, 5)],
        *[
            ("hour", at(60), "view", 1),
            ("hour", at(60), "click", 4),
            ("hour", at(60), None, 5),
        ],
        *[
            ("day", at(0), "view", 6),
            ("day", at(0), "click", 4),
            ("day", at(0), None, 10),
        ],
        *[("all", None, "view", 6), ("all", None, "click", 4), ("all", None, None, 10)],
    ],
    "gold_log_history": [
        (at(0), at(10), "view", 2, 1, 1),
        (at(0), at(10), "view", 5, 2, 3),
        (at(60), at(70), "view", 1, 3, 3),
        (at(60), at(70), "click", 3, 2, 2),
        (at(60), at(70), "click", 4, 3, 3),
    ],
    "layer_reconciliation": [(DAY_0, 3, 1, 1, 0, 1, 0), (DAY_1, 2, 0, 0, 1, 0, 1)],
    "late_event_correction": [
        (at(10), at(20), "view", 1, 1, 2),
        (at(20), at(30), "view", 1, 0, 1),
        (at(60), at(70), "view", 1, 0, 1),
    ],
    "watermark_delay_study": [
        *((minutes, 3, 2, 0.5) for minutes in (0, 1)),
        (5, 2, 2, 0.5),
        (10, 1, 1, 0.25),
        *((minutes, 0, 0, 0.0) for minutes in (30, 60, 360, 1440)),
    ],
    "stream_future_guard": [
        *[(1, 0, "accepted"), (2, 0, "invalid")],
        *[(3, 2, "late"), (4, 2, "accepted"), (5, 2, "accepted"), (6, 2, "future")],
    ],
    "stream_batch_report": [(0, None, 2, 1, 0, 0, 1), (2, LIMIT, 4, 0, 1, 1, 2)],
    "stream_late_rows": [(3, 2, "on the limit", LIMIT, LIMIT)],
    "stream_closed_sessions": [
        (1, *[LIMIT + timedelta(minutes=10)] * 2, 1),
        (3, *[LIMIT + TICK] * 2, 1),
    ],
    "gold_as_of_batch": [
        (0, 0, at(20), at(30), "view", 1),
        *(
            (as_of_batch, 2, at(m), at(m + 10), "view", n)
            for as_of_batch in (3, 1000)
            for m, n in ((10, 3), (20, 1), (60, 1))
        ),
    ],
}


@pytest.fixture(scope="module")
def example_data(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("examples"))
    for source, rows in TABLES.items():
        pq.write_table(to_arrow(rows, source.schema), source.table(data_dir).path)
    return data_dir


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_returns_expected_rows(spark, example_data, name):
    assert collect_multiset(PLANS[name](spark, example_data)) == Counter(EXPECTED[name])


@pytest.mark.parametrize(
    "name", ["silver_restart", "silver_forget_ids", "stream_dedup_bounded"]
)
def test_drops_row_at_watermark_and_keeps_row_one_microsecond_later(
    spark, example_data, name
):
    assert collect_multiset(PLANS[name](spark, example_data), "event_id") == Counter(
        [("newest",), ("just after",), ("fast",)]
    )
