"""Tests for physical plan properties that affect scalability."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, date_add, lit, nullifzero, when

from sluicebox.model import SILVER_KEY, SILVER_SCHEMA
from sluicebox.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    prefilter_by_source_keys,
)
from sluicebox.operators.pruning import MAX_LISTED_PARTITIONS, Footprint
from sluicebox.plans.catalogue import PLANS
from sluicebox.session import scoped_settings
from sluicebox.sinks.merge import insert_if_absent
from sluicebox.sources.layers import silver_table
from tests.support import (
    at,
    make_df,
    collect_multiset,
    make_silver_row,
    sum_task_metric,
)

PARSING_PLANS = [
    "required_fields",
    "tumbling_counts",
    "validate_schema",
    "schema_drift",
    "duplicate_id_report",
    "layer_reconciliation",
    "approx_delay_quantiles",
    "approx_hot_keys",
]

JOIN_PLANS = [
    "new_events",
    "purchase_attribution",
    "conversion_funnel",
    "bronze_offset_gaps",
    "traffic_forecast",
]


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", PARSING_PLANS)
def test_payload_is_parsed_once_in_jvm(spark, recorded, explain, name):
    plan = explain(PLANS[name](spark, recorded))
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("name", [*PARSING_PLANS, "purchase_attribution"])
def test_codegen_methods_stay_below_jit_size_limit(spark, recorded, capsys, name):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        PLANS[name](spark, recorded).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize("name", JOIN_PLANS)
def test_plan_has_no_cartesian_or_nested_loop_joins(spark, recorded, explain, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", explain(PLANS[name](spark, recorded))
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("cohort_retention", "user_id:int,event_date:date"),
        ("traffic_anomalies", "timestamp:timestamp"),
        ("approx_hot_keys", "value:binary"),
    ],
)
def test_plan_prunes_columns_and_scans_once(spark, recorded, explain, name, columns):
    assert re.findall(
        r"ReadSchema: struct<(.*)>", explain(PLANS[name](spark, recorded))
    ) == [columns]


def test_top_n_limit_is_applied_before_shuffle(spark, recorded, explain):
    assert re.search(
        r"row_number\(\), 10, Partial",
        explain(PLANS["top_users_daily"](spark, recorded)),
    )


def test_broadcasts_only_within_row_limit(spark, explain):
    df = make_df(
        spark, [make_silver_row("a", at()), make_silver_row("b", at())], SILVER_SCHEMA
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for limit, expected in ((2, True), (1, False)):
            assert (
                "Broadcast"
                in explain(df.join(broadcast_if_small(df, limit), "event_id"))
            ) is expected
        for row_count, expected in (
            (MAX_BROADCAST_ROWS, True),
            (MAX_BROADCAST_ROWS + 1, False),
        ):
            assert (
                "Broadcast"
                in explain(prefilter_by_source_keys(df, df, SILVER_KEY, row_count))
            ) is expected


def test_batch_dates_prune_partitions(spark, tmp_path, explain):
    silver = silver_table(str(tmp_path))
    batch_df = make_df(spark, [make_silver_row("a", at())], SILVER_SCHEMA)
    silver.append(batch_df)
    plan = explain(Footprint.of(batch_df, "event_date").restrict(silver.read(spark)))
    assert re.search(r"PartitionFilters: .*2025-03-30", plan)


@pytest.mark.parametrize("days", [3, MAX_LISTED_PARTITIONS + 1])
def test_footprint_splits_table_exactly_regardless_of_partition_count(spark, days):
    def make_dates_df(count):
        day = when(col("id") >= 0, date_add(lit(at().date()), col("id").cast("int")))
        return spark.range(-1, count).select(day.alias("day"))

    footprint = Footprint.of(make_dates_df(days), "day")
    target_df = make_dates_df(days + 1)
    assert collect_multiset(footprint.restrict(target_df)) == collect_multiset(
        make_dates_df(days)
    )
    assert collect_multiset(footprint.exclude(target_df)) == {
        (at().date() + timedelta(days),): 1
    }


@pytest.mark.parametrize(
    ("days", "greatest"),
    [(0, None), (1, None), (3, 2), (MAX_LISTED_PARTITIONS + 9, 2008)],
)
def test_footprint_computes_max_measure_regardless_of_partition_count(
    spark, days, greatest
):
    footprint = Footprint.of(spark.range(days), "id", nullifzero("id"))
    assert (footprint.row_count, footprint.greatest) == (days, greatest)


def test_batch_with_small_partition_overlap_is_shuffled_only_for_write(spark, tmp_path):
    silver = silver_table(str(tmp_path))
    new_rows = [make_silver_row(str(i), at(days=1)) for i in range(1000)]
    silver.append(make_df(spark, [make_silver_row("a", at())] * 2, SILVER_SCHEMA))
    batch_df = make_df(
        spark,
        [make_silver_row("a", at(5)), make_silver_row("b", at(5)), *new_rows],
        SILVER_SCHEMA,
    )
    shuffled_before = sum_task_metric(spark, "shuffleRecordsWritten")
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        insert_if_absent(batch_df, silver, SILVER_KEY)
    assert (
        len(new_rows)
        < sum_task_metric(spark, "shuffleRecordsWritten") - shuffled_before
        < 1.1 * len(new_rows)
    )
    assert collect_multiset(silver.read(spark)) == {
        make_silver_row("a", at()): 2,
        make_silver_row("b", at(5)): 1,
    } | dict.fromkeys(new_rows, 1)
