"""Tests that compare sketches with exact results, and models with holdout data or brute-force solutions."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit, when

from sluicebox.analytics.forecast import backtest_forecast
from sluicebox.analytics.propensity import backtest_propensity
from sluicebox.analytics.reach import purchase_reach
from sluicebox.analytics.segments import segment_users
from sluicebox.functions.predicates import TYPE_COUNT_COLUMNS
from sluicebox.model import KNOWN_TYPES, SILVER_KEY, SILVER_SCHEMA
from sluicebox.operators import sketches
from sluicebox.plans.catalogue import PLANS
from sluicebox.plans.sql import ARRIVALS, PARSED_BRONZE, USER_EVENTS
from sluicebox.plans.workspace import SILVER
from tests.support import (
    query_duckdb,
    at,
    list_data_files,
    make_df,
    collect_multiset,
    make_silver_row,
    arrow_to_tuples,
)


@pytest.fixture(params=["awkward_data", "recorded_large"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["recorded", "recorded_large"])
def recorded_dir(request):
    return request.getfixturevalue(request.param)


def answer(spark, plan_name, data_dir):
    return arrow_to_tuples(PLANS[plan_name](spark, data_dir).toArrow())


def test_active_user_estimates_are_within_five_percent(spark, data_dir):
    query = f"""
        WITH {USER_EVENTS}
        SELECT grain, period_start, count(*), count(DISTINCT user_id)
        FROM (SELECT user_id, unnest(['day', 'week', 'all']) AS grain,
                     unnest([event_date, date_trunc('week', event_date)::DATE, NULL]) AS period_start
              FROM user_events)
        GROUP BY ALL"""
    exact = {row[:2]: row[2:] for row in arrow_to_tuples(query_duckdb(data_dir, query))}
    estimated = {
        row[:2]: row[2:] for row in answer(spark, "approx_active_users", data_dir)
    }
    assert estimated == {
        key: (events, pytest.approx(users, rel=0.05, abs=2))
        for key, (events, users) in exact.items()
    }


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = f"""
        WITH {PARSED_BRONZE}
        SELECT sent_at::DATE, list_sort(list((epoch_us(sent_at) - epoch_us(timestamp)) / 1e6))
        FROM parsed WHERE timestamp IS NOT NULL GROUP BY ALL"""
    exact = dict(arrow_to_tuples(query_duckdb(data_dir, query)))
    estimated = answer(spark, "approx_delay_quantiles", data_dir)
    assert {day: count for day, count, *_ in estimated} == {
        day: len(delays) for day, delays in exact.items()
    }
    for day, count, *quantiles in estimated:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.002) * count), 1)
            max_rank = min(math.ceil((probability + 0.002) * count) + 1, count)
            assert exact[day][min_rank - 1] <= quantile <= exact[day][max_rank - 1]


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, data_dir):
    query = f"""
        WITH {PARSED_BRONZE}
        SELECT name, text, count(*), (sum(count(*)) OVER (PARTITION BY name))::BIGINT
        FROM (SELECT unnest(['user_id', 'event_id']) AS name, unnest([user_id::VARCHAR, event_id]) AS text FROM parsed)
        WHERE text IS NOT NULL GROUP BY name, text"""
    exact = {row[:2]: row[2:] for row in arrow_to_tuples(query_duckdb(data_dir, query))}
    estimated = {row[:2]: row[2] for row in answer(spark, "approx_hot_keys", data_dir)}
    assert {
        key for key, (count, total) in exact.items() if count >= 0.002 * total
    } <= estimated.keys()
    for key, estimate in estimated.items():
        count, total = exact[key]
        assert count >= 0.001 * total and abs(estimate - count) <= 0.001 * total


def test_frequent_values_stay_within_error_bound_after_two_merges(spark, monkeypatch):
    monkeypatch.setattr(sketches, "MERGE_FAN_IN", 3)
    skewed_value = when(col("id") % 100 < 5, -(col("id") % 100)).otherwise(col("id"))
    df = spark.range(200_000, numPartitions=10).select(skewed_value.alias("number"))
    frequent_df = sketches.estimate_frequent_values(
        df, ["number"], share=0.008, error=0.002
    )
    estimated = {
        value: estimate for _, value, estimate in collect_multiset(frequent_df)
    }
    assert estimated.keys() == {"0", "-1", "-2", "-3", "-4"}
    assert all(2_000 <= estimate <= 2_400 for estimate in estimated.values())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    query = f"""
        WITH {ARRIVALS}
        SELECT arrival_id, event_id, event_date, silver_events.timestamp IS NOT NULL
        FROM arrivals LEFT JOIN silver_events USING (event_id, event_date)
        WHERE event_id IS NOT NULL AND event_date IS NOT NULL"""
    exact = sorted(arrow_to_tuples(query_duckdb(data_dir, query)))
    estimated = sorted(answer(spark, "approx_stored_key_screen", data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    absent_keys = {row[1:3] for row in exact if not row[3]}
    reported_absent_keys = {row[1:3] for row in estimated if row[3] is False}
    assert reported_absent_keys <= absent_keys
    assert len(absent_keys - reported_absent_keys) <= 0.02 * len(absent_keys) + 5


def test_bloom_filter_uses_under_three_bytes_per_key(spark, recorded_large, tmp_path):
    silver_df = SILVER.read(spark, recorded_large)
    sketches.build_bloom_filter(silver_df, SILVER_KEY).write.parquet(
        str(tmp_path / "filter")
    )
    assert (
        sum(file.stat().st_size for file in list_data_files(tmp_path))
        < 3 * silver_df.count()
    )


def solve_reach(rows: list[tuple]) -> dict:
    """Return each event type's count and probability of reaching a purchase, using a dense linear solve."""
    events = sorted(
        (user_id, time, event_id, day, event_type)
        for user_id, event_type, time, event_id, day in rows
        if user_id is not None
    )
    event_types = sorted({event[-1] for event in events})
    counts = np.array(
        [sum(event[-1] == event_type for event in events) for event_type in event_types]
    )
    matrix = np.diag(counts.astype(float))
    for event, next_event in zip(events, events[1:]):
        if (
            event[-1] != "purchase"
            and event[0] == next_event[0]
            and (next_event[1] - event[1]).total_seconds() <= 1800
        ):
            matrix[event_types.index(event[-1]), event_types.index(next_event[-1])] -= 1
    solution = np.linalg.solve(
        matrix, counts * [event_type == "purchase" for event_type in event_types]
    )
    return {
        event_type: (count, pytest.approx(value, abs=1e-9))
        for event_type, count, value in zip(event_types, counts, solution)
    }


def test_reach_probabilities_match_exact_solution(spark, data_dir):
    actual = {
        row[0]: row[1:] for row in answer(spark, "purchase_reach_probability", data_dir)
    }
    assert actual == solve_reach(
        arrow_to_tuples(query_duckdb(data_dir, "FROM silver_events"))
    )


def test_reach_probabilities_stay_exact_with_high_cardinality_and_long_loops(spark):
    sessions = [["view", "click"] * 20 + ["purchase"]] * 30 + [["view"]] * 9
    sessions += [["rare", "view", "odd", "rare", "purchase"], ["stuck", "dead end"]]
    sessions += [
        [f"step {step}" for step in range(start, start + 11)] + ["view"]
        for start in range(0, 2000, 10)
    ]
    sessions += [
        ["heartbeat"] * 60 + ["purchase"],
        ["ping", "pong"] * 300 + ["purchase"],
        ["pong"],
    ]
    rows = [
        make_silver_row(f"{user_id}-{step}", at(step), event_type, user_id)
        for user_id, session in enumerate(sessions)
        for step, event_type in enumerate(session)
    ]
    reach_df = purchase_reach(make_df(spark, rows, SILVER_SCHEMA))
    assert {row[0]: row[1:] for row in collect_multiset(reach_df)} == solve_reach(rows)


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, recorded_dir):
    users = PLANS["user_segments"](spark, recorded_dir).toPandas()
    points = np.log1p(users[list(TYPE_COUNT_COLUMNS)].to_numpy())

    def compute_inertia(labels):
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    def run_kmeans(seed):
        centroids = np.array(
            random.Random(seed).sample(list(np.unique(points, axis=0)), 4)
        )
        for _ in range(40):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        return labels

    assert set(users.segment) == {0, 1, 2, 3}
    assert users.groupby(list(TYPE_COUNT_COLUMNS)).segment.nunique().max() == 1
    assert compute_inertia(users.segment.to_numpy()) <= 1.1 * min(
        compute_inertia(run_kmeans(seed)) for seed in range(50)
    )


def test_segmentation_weights_feature_vectors_by_user_count(spark):
    common_rows = [
        make_silver_row("", at(), ("scroll", "view", "click")[user_id % 3], user_id)
        for user_id in range(3000)
    ]
    rng = random.Random(1)
    outlier_rows = [
        make_silver_row("", at(), rng.choice(KNOWN_TYPES), -i)
        for i in range(1, 30)
        for _ in range(9 + i)
    ]
    segments_df = segment_users(
        make_df(spark, common_rows + outlier_rows, SILVER_SCHEMA)
    )
    assert sorted(collect_multiset(segments_df, "segment").values()) == [
        29,
        1000,
        1000,
        1000,
    ]


def test_segmentation_separates_distinct_vectors_when_fewer_than_segments(spark):
    rows = [
        make_silver_row("a", at(), "scroll", 1),
        make_silver_row("b", at(), "view", 2),
        make_silver_row("c", at(), "view", 3),
    ]
    segments_df = segment_users(
        make_df(spark, [*rows, make_silver_row("d", at(), "view", None)], SILVER_SCHEMA)
    )
    assert set(collect_multiset(segments_df)) == {
        (1, 0, 0, 0, 0),
        (2, 1, 0, 0, 1),
        (3, 1, 0, 0, 1),
    }


def test_propensity_meets_auc_and_brier_score_baselines(spark, recorded_dir):
    users = PLANS["purchase_propensity"](spark, recorded_dir).toPandas()

    def compute_auc(scores):
        num_buyers = users.purchased.sum()
        return (
            scores.rank()[users.purchased].sum() - num_buyers * (num_buyers + 1) / 2
        ) / (num_buyers * (len(users) - num_buyers))

    assert compute_auc(users.probability) >= compute_auc(users.prior_purchases)
    assert ((users.probability - users.purchased) ** 2).mean() < users.purchased.var(
        ddof=0
    )


def test_propensity_scores_all_prior_users_and_excludes_holdout_from_features(
    spark, awkward_data
):
    query = f"""
        WITH {USER_EVENTS}, marked AS (
            SELECT *, event_date > (SELECT max(event_date) - 7 FROM silver) AS held_out,
                   event_type = 'purchase' AS bought
            FROM user_events
        )
        SELECT user_id, count(*) FILTER (bought AND NOT held_out), bool_or(bought AND held_out)
        FROM marked GROUP BY ALL HAVING NOT bool_and(held_out)"""
    predictions = answer(spark, "purchase_propensity", awkward_data)
    assert sorted(row[:3] for row in predictions) == sorted(
        arrow_to_tuples(query_duckdb(awkward_data, query))
    )
    assert all(0 <= row[3] <= 1 for row in predictions)


@pytest.mark.parametrize(
    ("backtest", "day", "keys", "prediction"),
    [
        (backtest_propensity, "event_date", ["user_id"], "probability"),
        (
            backtest_forecast,
            "to_date(timestamp)",
            ["hour_start", "event_type"],
            "forecast_count",
        ),
    ],
)
def test_holdout_week_does_not_leak_into_predictions(
    spark, recorded, backtest, day, keys, prediction
):
    events_df = SILVER.read(spark, recorded)
    is_held_out = (
        datediff(lit(events_df.agg(F.max(expr(day))).first()[0]), expr(day)) < 7
    )
    modified_df = events_df.withColumn(
        "event_type", when(is_held_out, "purchase").otherwise(events_df.event_type)
    )
    before, after = (
        backtest(df).orderBy(keys).toPandas()[prediction].tolist()
        for df in (events_df, modified_df)
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_forecast_beats_seasonal_naive_baseline(spark, recorded_dir):
    query = "SELECT epoch_us(timestamp) // 3600000000, event_type, count(*) FROM silver_events GROUP BY ALL"
    counts = {
        row[:2]: row[2] for row in arrow_to_tuples(query_duckdb(recorded_dir, query))
    }
    predictions = answer(spark, "traffic_forecast", recorded_dir)
    holdout = {
        (int(row[0].timestamp()) // 3600, row[1]): row[2:] for row in predictions
    }
    assert len(holdout) == 504 and max(holdout)[0] // 24 == max(counts)[0] // 24
    assert all(
        actual == counts.get(key, 0) and forecast >= 0
        for key, (actual, forecast) in holdout.items()
    )
    naive_error = sum(
        (actual - counts.get((hour - 168, event_type), 0)) ** 2
        for (hour, event_type), (actual, _) in holdout.items()
    )
    assert (
        sum((actual - forecast) ** 2 for actual, forecast in holdout.values())
        <= 0.9 * naive_error
    )


def test_forecast_is_zero_without_history(spark):
    forecast_df = backtest_forecast(
        make_df(spark, [make_silver_row("a", at(), "scroll")], SILVER_SCHEMA)
    )
    assert collect_multiset(forecast_df, "actual_count", "forecast_count") == {
        (0, 0.0): 504
    }


def test_forecast_uses_history_of_any_age(spark):
    rows = [make_silver_row(str(hour), at(60 * hour)) for hour in range(14 * 24)] + [
        make_silver_row("fast", at(days=100))
    ]
    forecast_df = backtest_forecast(make_df(spark, rows, SILVER_SCHEMA)).where(
        "event_type = 'view'"
    )
    assert [row.forecast_count for row in forecast_df.collect()] == pytest.approx(
        [1.0] * 168
    )
