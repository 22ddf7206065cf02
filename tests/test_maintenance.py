"""Tests for the scope and idempotency of merge and repair jobs."""

from collections import Counter
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

from sluicebox.maintenance.bronze import compact
from sluicebox.maintenance.gold import (
    publish_current_counts,
    recompute_counts,
    refresh_counts,
    retract_users,
)
from sluicebox.maintenance.reports import SILVER_REPORTS
from sluicebox.maintenance.silver import (
    apply_corrections,
    backfill,
    merge_arrivals,
    recover,
    repartition_by_utc_date,
    merge_with_schema_evolution,
)
from sluicebox.model import (
    ARRIVAL_SCHEMA,
    GOLD_SCHEMA,
    MESSAGE_SCHEMA,
    SILVER_KEY,
    SILVER_SCHEMA,
    build_schema,
)
from sluicebox.operators import pruning
from sluicebox.operators.windows import count_by_window
from sluicebox.plans.workspace import ARRIVALS, BRONZE, GOLD_LOG, SILVER
from sluicebox.sinks.merge import insert_if_absent, read_affected_partitions
from sluicebox.sources.layers import (
    bronze_table,
    count_log_table,
    gold_table,
    silver_table,
    with_gold_partition,
)
from sluicebox.sources.table import Table
from tests.support import (
    make_arrival,
    at,
    list_data_files,
    make_df,
    make_message,
    make_payload,
    collect_multiset,
    make_silver_row,
    collect_sorted_values,
)


@pytest.fixture
def silver(tmp_path):
    return silver_table(str(tmp_path / "silver"))


def list_partition_files(table, days):
    return list_data_files(f"{table.path}/event_date={at(days=days).date()}")


def test_insert_if_absent_skips_existing_keys_and_inserts_same_id_on_other_date(
    spark, silver
):
    insert_if_absent(make_df(spark, [], SILVER_SCHEMA), silver, SILVER_KEY)
    existing_row = make_silver_row("a", at())
    new_rows = [make_silver_row("a", at(days=1)), make_silver_row("A", at())]
    insert_if_absent(make_df(spark, [existing_row], SILVER_SCHEMA), silver, SILVER_KEY)
    files_before = list_data_files(silver.path)
    insert_if_absent(
        make_df(
            spark, [make_silver_row("a", at(5), "click"), *new_rows], SILVER_SCHEMA
        ),
        silver,
        SILVER_KEY,
    )
    assert collect_multiset(silver.read(spark)) == Counter([existing_row, *new_rows])
    assert files_before < list_data_files(silver.path)


@pytest.mark.parametrize(("nulls_match", "stored_rows"), [(False, 2), (True, 1)])
def test_null_keys_match_only_when_enabled(spark, silver, nulls_match, stored_rows):
    for _ in range(2):
        insert_if_absent(
            make_df(spark, [(None,) * 5], SILVER_SCHEMA),
            silver,
            SILVER_KEY,
            nulls_match=nulls_match,
        )
    assert silver.read(spark).count() == stored_rows


def test_merge_accepts_sql_condition_without_keys(spark, silver):
    silver.append(make_df(spark, [make_silver_row("a", at())], SILVER_SCHEMA))
    source_df = make_df(
        spark, [make_silver_row("A", at()), make_silver_row("b", at())], SILVER_SCHEMA
    )
    insert_if_absent(
        source_df,
        silver,
        keys=(),
        condition="lower(target.event_id) = lower(source.event_id)",
    )
    assert collect_sorted_values(silver.read(spark), "event_id") == ["a", "b"]


def test_merge_fails_on_corrupt_target_without_recreating_it(spark, silver):
    source_df = make_df(spark, [make_silver_row("a", at())], SILVER_SCHEMA)
    silver.append(source_df)
    (file,) = list_data_files(silver.path)
    # Simulate a corrupt data file.
    file.write_bytes(b"no longer Parquet")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        insert_if_absent(source_df, silver, SILVER_KEY)
    assert list_data_files(silver.path) == {file}


def test_merge_lists_files_only_in_affected_partitions(spark, silver):
    silver.append(
        make_df(
            spark,
            [make_silver_row("a", at(days=days)) for days in range(3)],
            SILVER_SCHEMA,
        )
    )
    source_df = make_df(
        spark,
        [make_silver_row("b", at(days=1)), make_silver_row("b", at(days=9))],
        SILVER_SCHEMA,
    )
    input_files = {
        Path(file.removeprefix("file://"))
        for file in read_affected_partitions(source_df, silver).inputFiles()
    }
    assert input_files == list_partition_files(silver, 1)
    # Add a conflicting partition directory that would make a full table listing fail.
    source_df.write.parquet(f"{silver.path}/event_date={at().date()}/stray=1")
    insert_if_absent(source_df, silver, SILVER_KEY)
    assert len(list_partition_files(silver, 1)) == 2


def test_corrections_do_not_rewrite_other_partitions(spark, silver):
    unchanged_rows = [make_silver_row("old", at(days=-1)), make_silver_row("b", at())]
    silver.append(
        make_df(spark, [*unchanged_rows, make_silver_row("a", at())], SILVER_SCHEMA)
    )
    files_before = list_partition_files(silver, -1)
    corrections = [
        make_arrival(9, 0, "a", at(1)),
        make_arrival(2, 1, "a", at(2), user_id=None),
    ]
    apply_corrections(make_df(spark, corrections, ARRIVAL_SCHEMA), silver)
    assert collect_multiset(silver.read(spark)) == Counter(
        [*unchanged_rows, make_silver_row("a", at(2), user_id=None)]
    )
    assert list_partition_files(silver, -1) == files_before


def test_backfill_clears_partitions_missing_from_bronze(spark, silver):
    old_row = make_silver_row("old", at(days=-1))
    silver.append(
        make_df(
            spark,
            [
                old_row,
                make_silver_row("stale", at()),
                make_silver_row("gone", at(days=5)),
            ],
            SILVER_SCHEMA,
        )
    )
    files_before = list_partition_files(silver, -1)
    messages = [
        make_message(0, make_payload("new", at())),
        make_message(1, make_payload("too early", at(days=-1))),
    ]
    backfill(make_df(spark, messages, MESSAGE_SCHEMA), silver, at().date())
    assert collect_multiset(silver.read(spark)) == Counter(
        [old_row, make_silver_row("new", at())]
    )
    assert list_partition_files(silver, -1) == files_before


def test_interrupted_backfill_completes_on_retry(spark, silver, monkeypatch):
    existing_rows = [
        make_silver_row("old", at(days=-1)),
        make_silver_row("stale", at()),
        make_silver_row("gone", at(days=5)),
    ]
    silver.append(make_df(spark, existing_rows, SILVER_SCHEMA))
    messages_df = make_df(
        spark,
        [
            make_message(days, make_payload(str(days), at(days=days)))
            for days in range(3)
        ],
        MESSAGE_SCHEMA,
    )
    failing_df = messages_df.repartition(3).withColumn(
        "value", expr("IF(offset = 2, raise_error('broken off'), value)")
    )
    with pytest.raises(Exception, match="broken off"):
        backfill(failing_df, silver, at().date())
    assert collect_multiset(silver.read(spark)) == Counter(existing_rows)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "empty_partitions", None)
        backfill(messages_df, silver, at().date())
    backfill(messages_df, silver, at().date())
    assert collect_sorted_values(silver.read(spark), "event_id") == [
        "0",
        "1",
        "2",
        "old",
    ]


def test_refresh_preserves_unaffected_counts(spark, silver, tmp_path):
    gold = gold_table(str(tmp_path / "gold"))
    unaffected_counts = [
        (at(days=30), at(10, days=30), "view", 5),
        (at(), at(10), "click", 5),
    ]
    gold.append(with_gold_partition(make_df(spark, unaffected_counts, GOLD_SCHEMA)))
    silver.append(
        make_df(
            spark,
            [make_silver_row("x", at(days=30)), make_silver_row("y", at(), "click")],
            SILVER_SCHEMA,
        )
    )
    arrivals_df = make_df(
        spark,
        [make_arrival(1, 0, "a", at()), make_arrival(2, 0, "b", at(days=64))],
        ARRIVAL_SCHEMA,
    )
    merge_arrivals(arrivals_df, silver)
    refresh_counts(arrivals_df, silver, gold)
    new_counts = [(at(days=days), at(10, days=days), "view", 1) for days in (0, 64)]
    assert collect_multiset(gold.read(spark), *GOLD_SCHEMA.names) == Counter(
        unaffected_counts + new_counts
    )


def test_retraction_interrupted_between_table_writes_completes_on_retry(
    spark, silver, tmp_path, monkeypatch
):
    retained_rows = [
        make_silver_row("a", at(), user_id=None),
        make_silver_row("b", at(days=1)),
    ]
    retracted_rows = [
        make_silver_row("b", at(), user_id=7),
        make_silver_row("c", at(days=2), user_id=7, misdated_by=1),
    ]
    gold = gold_table(str(tmp_path / "gold"))
    users_df = spark.createDataFrame([(7,), (None,)], "user_id int")
    silver.append(make_df(spark, retained_rows + retracted_rows, SILVER_SCHEMA))
    recompute_counts(silver.read(spark), gold)
    files_before = list_partition_files(silver, 1)
    original_replace = Table.replace_partitions
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Table,
            "replace_partitions",
            lambda table, df: original_replace(table, df) if table == gold else 1 / 0,
        )
        retract_users(users_df, silver, gold)
    for _ in range(2):
        retract_users(users_df, silver, gold)
        assert collect_multiset(silver.read(spark)) == Counter(retained_rows)
        assert collect_multiset(gold.read(spark), "window_start", "event_count") == {
            (at(), 1): 1,
            (at(days=1), 1): 1,
        }
    assert list_partition_files(silver, 1) == files_before


def test_repartition_by_utc_date_rewrites_only_changed_partitions(spark, silver):
    correct_row = make_silver_row("double", at(), "click")
    swapped_rows = [
        make_silver_row("swap", at(days=3), misdated_by=1),
        make_silver_row("swap", at(days=4), misdated_by=-1),
    ]
    silver.append(
        make_df(
            spark,
            [
                correct_row,
                make_silver_row("double", at(), misdated_by=-1),
                *swapped_rows,
            ],
            SILVER_SCHEMA,
        )
    )
    files_before = list_partition_files(silver, 0)
    repartition_by_utc_date(spark, silver)
    moved_rows = [
        make_silver_row("swap", at(days=3)),
        make_silver_row("swap", at(days=4)),
    ]
    assert collect_multiset(silver.read(spark)) == Counter([correct_row, *moved_rows])
    assert list_partition_files(silver, 0) == files_before


def test_added_columns_are_null_in_existing_rows_and_preserved_on_rewrite(
    spark, silver
):
    silver.append(
        make_df(
            spark, [make_silver_row("old", at(days=1), misdated_by=-1)], SILVER_SCHEMA
        )
    )
    messages_df = make_df(
        spark, [make_message(0, make_payload("new", at(), device="tv"))], MESSAGE_SCHEMA
    )
    evolved_table = merge_with_schema_evolution(
        messages_df, silver, build_schema(device=StringType())
    )
    repartition_by_utc_date(spark, silver.with_stored_columns(spark))
    assert collect_multiset(evolved_table.read(spark), "event_id", "device") == Counter(
        [("old", None), ("new", "tv")]
    )
    with pytest.raises(ValueError, match="already has"):
        merge_with_schema_evolution(
            messages_df, evolved_table, build_schema(Device=StringType())
        )


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (merge_arrivals, ARRIVALS),
        (apply_corrections, ARRIVALS),
        (backfill, BRONZE),
        (recover, BRONZE),
        (lambda df, table: repartition_by_utc_date(df.sparkSession, table), SILVER),
    ],
)
def test_job_is_idempotent_even_above_partition_listing_limit(
    spark, awkward_data, silver, monkeypatch, job, source
):
    silver.append(SILVER.read(spark, awkward_data))
    job(source.read(spark, awkward_data), silver)
    first_run_rows = collect_multiset(silver.read(spark))
    monkeypatch.setattr(pruning, "MAX_LISTED_PARTITIONS", 1)
    job(source.read(spark, awkward_data), silver)
    assert collect_multiset(silver.read(spark)) == first_run_rows


def test_refresh_matches_full_recompute_after_interrupted_run(
    spark, awkward_data, silver, tmp_path
):
    gold = gold_table(str(tmp_path / "gold"))
    arrivals_df = ARRIVALS.read(spark, awkward_data)
    silver.append(SILVER.read(spark, awkward_data))
    recompute_counts(silver.read(spark), gold)
    for _ in range(2):
        merge_arrivals(arrivals_df, silver)
    assert not refresh_counts(arrivals_df, silver, gold).isEmpty()
    assert refresh_counts(arrivals_df, silver, gold).isEmpty()
    assert collect_multiset(gold.read(spark), *GOLD_SCHEMA.names) == collect_multiset(
        count_by_window(silver.read(spark))
    )


def test_compaction_writes_one_file_per_day_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    bronze = bronze_table(str(tmp_path / "bronze"))
    bronze.append(BRONZE.read(spark, awkward_data).repartition(8))
    files_before = list_data_files(bronze.path)
    compacted = compact(spark, bronze, str(tmp_path / "once"))
    recompacted = compact(spark, compacted, str(tmp_path / "twice"))
    assert collect_multiset(recompacted.read(spark)) == collect_multiset(
        compacted.read(spark)
    )
    assert len(list_data_files(compacted.path)) == len(
        list(Path(compacted.path).glob("message_date=*"))
    )
    assert list_data_files(bronze.path) == files_before
    with pytest.raises(ValueError, match="apart"):
        compact(spark, bronze, str(tmp_path))


def test_publish_current_counts_overwrites_target_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    first_table = count_log_table(str(tmp_path / "first"))
    second_table = count_log_table(str(tmp_path / "second"))
    second_table.append(make_df(spark, [(at(), at(10), "stale", 1)], GOLD_SCHEMA))
    publish_current_counts(spark, GOLD_LOG.table(awkward_data), first_table)
    publish_current_counts(spark, first_table, second_table)
    assert collect_multiset(second_table.read(spark)) == collect_multiset(
        first_table.read(spark)
    )


@pytest.mark.parametrize("name", ["daily-counts", "features"])
def test_report_overwrites_all_previous_rows(spark, tmp_path, name):
    for day in (0, 1):
        table = SILVER_REPORTS[name].write(
            make_df(spark, [make_silver_row("a", at(days=day))], SILVER_SCHEMA),
            str(tmp_path),
        )
    assert collect_sorted_values(table.read(spark), "event_date") == [at(days=1).date()]
