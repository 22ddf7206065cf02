"""Tests that streaming results are unaffected by micro-batch boundaries and batch retries after restarts."""

import shutil
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sluicebox.model import GOLD_SCHEMA, MESSAGE_SCHEMA, SILVER_SCHEMA
from sluicebox.plans import workspace
from sluicebox.plans.catalogue import PLANS, get_reference_sql
from sluicebox.plans.workspace import BRONZE, SILVER
from sluicebox.sources.layers import gold_table, silver_table
from sluicebox.sources.table import Table
from sluicebox.streaming import users
from sluicebox.streaming.gold import start_counts
from sluicebox.streaming.quarantine import (
    PARSED_SCHEMA,
    REJECTED_SCHEMA,
    start_validation,
)
from sluicebox.streaming.runner import await_completion, start_append
from sluicebox.streaming.sliding import SLIDING_SCHEMA, start_sliding_counts
from tests.support import (
    FileStreamSource,
    assert_matches_sql,
    at,
    delete_last_commit,
    make_df,
    collect_multiset,
    make_silver_row,
    arrow_to_tuples,
)

REPLAY_PLANS = [
    "silver_restart",
    "silver_forget_ids",
    "silver_guarded_routing",
    "single_hop_live",
    "gold_snapshot_log",
    "stream_dedup",
    "stream_dedup_bounded",
    "stream_late_rows",
    "stream_future_guard",
    "stream_counts_append",
    "stream_counts_update",
    "stream_closed_sessions",
    "stream_batch_report",
]

SILVER_CONSUMER_JOBS = {
    "gold_window_counts": (start_counts, gold_table, GOLD_SCHEMA),
    "stream_sliding_counts": (
        start_sliding_counts,
        partial(gold_table, schema=SLIDING_SCHEMA),
        SLIDING_SCHEMA,
    ),
    "stream_user_profiles": (
        users.start_profiles,
        users.profile_table,
        users.PROFILE_SCHEMA,
    ),
    "stream_click_conversion": (
        users.start_click_conversions,
        users.conversion_table,
        users.CONVERSION_SCHEMA,
    ),
}


def run_and_retry(start_query, run):
    await_completion(start_query())
    delete_last_commit(run)
    await_completion(start_query())


def replay_with_retries(recording, job, run):
    stream_df = recording.feed.stream(recording.spark)
    for batch_number in recording.batch_numbers:
        recording.release(batch_number)
        batch_run = replace(
            run, idle_batches=batch_number == recording.batch_numbers[-1]
        )
        run_and_retry(partial(job, stream_df, batch_run), run)
    # Restart once more with no new input.
    await_completion(job(stream_df, run))


@pytest.mark.parametrize("name", REPLAY_PLANS)
def test_replay_matches_sql_when_every_batch_is_retried(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(workspace, "replay", replay_with_retries)
    assert_matches_sql(
        PLANS[name](spark, awkward_data), awkward_data, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", SILVER_CONSUMER_JOBS)
def test_silver_consumers_are_independent_of_input_order_and_batching(
    spark, awkward_data, tmp_path, run, name
):
    start_query, table_factory, schema = SILVER_CONSUMER_JOBS[name]
    source = FileStreamSource(spark, tmp_path / "feed", SILVER_SCHEMA)
    table = table_factory(str(tmp_path / "table"))
    rows = arrow_to_tuples(pq.read_table(SILVER.table(awkward_data).path))
    for batch in ([], rows[0::2], rows[1::2]):
        source.add(batch)
        run_and_retry(lambda: start_query(source.stream, table, run), run)
    assert_matches_sql(
        table.read(spark).select(schema.names), awkward_data, get_reference_sql(name)
    )


def test_retry_restores_partition_lost_during_overwrite_including_unchanged_rows(
    spark, tmp_path, run
):
    source = FileStreamSource(spark, tmp_path / "feed", SILVER_SCHEMA)
    gold = gold_table(str(tmp_path / "gold"))
    for row in (make_silver_row("a", at(0)), make_silver_row("b", at(10))):
        source.add([row])
        await_completion(start_counts(source.stream, gold, run))
    (partition_dir,) = Path(gold.path).glob("window_date=*")
    shutil.rmtree(partition_dir)
    delete_last_commit(run)
    await_completion(start_counts(source.stream, gold, run))
    assert collect_multiset(gold.read(spark), "window_start", "event_count") == {
        (at(0), 1): 1,
        (at(10), 1): 1,
    }


def test_purchase_after_midnight_converts_click_from_earlier_batch(
    spark, tmp_path, run
):
    source = FileStreamSource(spark, tmp_path / "feed", SILVER_SCHEMA)
    table = users.conversion_table(str(tmp_path / "table"))
    for event_id, minute, event_type in (
        ("c", -5, "click"),
        ("p", 5, "purchase"),
        ("q", 1, "purchase"),
    ):
        source.add([make_silver_row(event_id, at(minute), event_type)])
        await_completion(users.start_click_conversions(source.stream, table, run))
    assert collect_multiset(table.read(spark), "event_id", "purchase_time") == {
        ("c", at(1)): 1
    }


def test_validation_routes_each_message_to_exactly_one_table(
    spark, awkward_data, tmp_path, run
):
    source = FileStreamSource(spark, tmp_path / "feed", MESSAGE_SCHEMA)
    parsed = Table(str(tmp_path / "parsed"), PARSED_SCHEMA)
    rejected = Table(str(tmp_path / "bad"), REJECTED_SCHEMA)
    rows = arrow_to_tuples(pq.read_table(BRONZE.table(awkward_data).path))
    for batch in (rows[0::2], rows[1::2]):
        source.add(batch)
        run_and_retry(
            lambda: start_validation(source.stream, parsed, rejected, run), run
        )
    parsed_keys, rejected_keys, source_keys = (
        collect_multiset(t.read(spark), "topic", "partition", "offset")
        for t in (parsed, rejected, source.table)
    )
    assert parsed_keys + rejected_keys == source_keys


def test_running_totals_reject_new_checkpoint_for_existing_table(spark, tmp_path, run):
    source = FileStreamSource(spark, tmp_path / "feed", SILVER_SCHEMA)
    table = gold_table(str(tmp_path / "table"), schema=SLIDING_SCHEMA)
    source.add([make_silver_row("a", at())])
    await_completion(start_sliding_counts(source.stream, table, run.below("old")))
    with pytest.raises(ValueError, match="count again"):
        start_sliding_counts(source.stream, table, run.below("new"))


def test_stream_opened_on_empty_silver_reads_dates_of_new_partitions(
    spark, tmp_path, run
):
    silver = silver_table(str(tmp_path / "silver"))
    target = Table(str(tmp_path / "copy"), SILVER_SCHEMA)
    silver.create(spark)
    stream_df = silver.stream(spark)
    row = make_silver_row("a", at(), misdated_by=1)
    silver.append(make_df(spark, [row], SILVER_SCHEMA))
    await_completion(start_append(stream_df, target, run))
    assert collect_multiset(target.read(spark)) == {row: 1}
