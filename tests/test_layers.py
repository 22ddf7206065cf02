"""Tests for the bronze, silver and gold jobs: incremental input, restarts, checkpoint loss and failures."""

import os
import time
from base64 import b64encode
from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from sluicebox.model import ARRIVAL_SCHEMA, GOLD_SCHEMA, MESSAGE_SCHEMA, SILVER_SCHEMA
from sluicebox.operators.quality import message_rules
from sluicebox.operators.windows import count_by_window
from sluicebox.plans.bronze import bronze_audit_columns
from sluicebox.session import scoped_settings
from sluicebox.sources.layers import (
    Lakehouse,
    quarantine_table,
    bronze_table,
    count_log_table,
    gold_table,
    silver_table,
)
from sluicebox.sources.table import Table
from sluicebox.sources.topic import FolderTopic
from sluicebox.streaming.bronze import (
    AUDITED_SCHEMA,
    start_ingest,
    start_resume,
    with_audit_columns,
)
from sluicebox.streaming.dedup import start_bounded_dedup
from sluicebox.streaming.gold import (
    snapshot_table,
    split_future_events,
    start_finalized_counts,
    start_counts,
    start_snapshot_log,
)
from sluicebox.streaming.medallion import catch_up, start_live
from sluicebox.streaming.runner import Run, await_completion, supervise
from sluicebox.streaming.silver import WatermarkGuard, start_cleanse, start_single_hop
from sluicebox.streaming.users import (
    SESSION_SCHEMA,
    conversion_table,
    profile_table,
    start_click_conversions,
    start_closed_sessions,
    start_profiles,
)
from tests.support import (
    FileStreamSource,
    make_arrival,
    assert_matches_sql,
    at,
    list_data_files,
    delete_last_commit,
    make_df,
    make_message,
    make_payload,
    collect_multiset,
    make_silver_row,
    sum_task_metric,
    collect_sorted_values,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "topic", MESSAGE_SCHEMA)


@pytest.fixture
def arrivals(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "arrivals", ARRIVAL_SCHEMA)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def state_rows(spark):
    """Yield a function that awaits a query and returns the state row count of each stateful operator."""

    def count_state_rows(query) -> list[int]:
        await_completion(query)
        return [operator.numRowsTotal for operator in query.lastProgress.stateOperators]

    with scoped_settings(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"}
    ):
        yield count_state_rows


def test_bronze_ingests_exactly_once_across_retries_and_checkpoint_loss(
    spark, topic, output, run
):
    bronze = bronze_table(output)
    messages = [
        make_message(offset, value)
        for offset, value in enumerate([None, b"", b"\xff", b"{}", b"{}", b"x"])
    ]
    phases = [
        (start_ingest, run.below("old")),
        (start_resume, run.below("new")),
        (start_ingest, run.below("new")),
    ]
    for i, (start, phase_run) in enumerate(phases):
        topic.add(messages[i::3])
        await_completion(start(topic.stream, bronze, phase_run))
        delete_last_commit(phase_run)
        await_completion(start(topic.stream, bronze, phase_run))
    assert collect_multiset(bronze.read(spark)) == Counter(messages)


def test_bronze_ingests_file_with_year_old_modification_time(spark, topic, output, run):
    for offset, age in enumerate((timedelta(0), timedelta(days=365))):
        existing_files = list_data_files(topic.table.path)
        mtime = time.time() - age.total_seconds()
        topic.add([make_message(offset, b"")])
        (new_file,) = list_data_files(topic.table.path) - existing_files
        os.utime(new_file, (mtime, mtime))
        await_completion(start_ingest(topic.stream, bronze_table(output), run))
    assert collect_sorted_values(bronze_table(output).read(spark), "offset") == [0, 1]


def test_ingest_time_is_constant_per_batch_and_unchanged_on_retry(
    spark, topic, output, run
):
    bronze = bronze_table(output, schema=AUDITED_SCHEMA)
    for start_offset in (0, 2):
        topic.add(
            [make_message(start_offset, b""), make_message(start_offset + 1, None)]
        )
        await_completion(start_ingest(with_audit_columns(topic.stream), bronze, run))
    rows_before_retry = collect_multiset(bronze.read(spark))
    delete_last_commit(run)
    await_completion(start_ingest(with_audit_columns(topic.stream), bronze, run))
    assert collect_multiset(bronze.read(spark)) == rows_before_retry
    assert list(collect_multiset(bronze.read(spark), "ingested_at").values()) == [2, 2]


def test_audit_columns_record_source_position(spark, awkward_data):
    query = """
        SELECT topic, partition, "offset", concat_ws(':', topic, partition, "offset") AS source_position,
               octet_length(value) AS value_bytes
        FROM topic_messages"""
    audited_df = bronze_audit_columns(spark, awkward_data)
    assert_matches_sql(
        audited_df.dropna(subset="ingested_at").drop("ingested_at"), awkward_data, query
    )


@pytest.mark.parametrize(
    ("options", "stored_ids"),
    [
        (None, ["a", "b", "late", "mended", "on the limit", "timely"]),
        ({}, ["a", "b", "mended", "timely"]),
        ({"forget_ids": True}, ["a", "a", "b", "mended", "timely"]),
    ],
)
def test_silver_processes_incremental_appends(
    spark, topic, output, run, options, stored_ids
):
    silver = silver_table(output)
    guard = (
        None
        if options is None
        else WatermarkGuard(quarantine_table(f"{output}_aside"), **options)
    )
    batches = [
        [make_payload("a", at(0)), make_payload("mended", at(1), event_type=None)],
        [make_payload("mended", at(1)), make_payload("b", at(60))],
        [
            make_payload("late", at(5)),
            make_payload("on the limit", at(50)),
            make_payload("timely", at(51)),
            make_payload("a", at(days=1)),
        ],
    ]
    for batch_no, payloads in enumerate(batches):
        topic.add(
            [
                make_message(10 * batch_no + i, payload, at(days=1))
                for i, payload in enumerate(payloads)
            ]
        )
        await_completion(start_cleanse(topic.stream, silver, run, guard))
    assert collect_sorted_values(silver.read(spark), "event_id") == stored_ids


@pytest.mark.parametrize(
    ("start", "stored_rows"), [(start_cleanse, 1), (start_single_hop, 3)]
)
def test_checkpoint_loss_does_not_duplicate_events(
    spark, topic, output, run, start, stored_rows
):
    silver = silver_table(output)
    topic.add(
        [
            make_message(0, b"junk"),
            make_message(1, None),
            make_message(2, b'{"event_id": "timeless"}'),
        ]
    )
    await_completion(start(topic.stream, silver, run.below("old")))
    topic.add(
        [
            make_message(3, make_payload("a", at())),
            make_message(4, make_payload("a", at(days=1))),
        ]
    )
    for checkpoint in ("old", "new"):
        await_completion(start(topic.stream, silver, run.below(checkpoint)))
    assert silver.read(spark).count() == stored_rows


def test_catch_up_propagates_new_input_to_gold_and_is_idempotent(spark, topic, output):
    lake = Lakehouse(output)
    source = FolderTopic(topic.table.path)
    catch_up(spark, source, lake, state_partitions=2)
    for offset, event_ids in ((0, "aab"), (3, "bc")):
        topic.add(
            [
                make_message(offset + i, make_payload(event_id, at()))
                for i, event_id in enumerate(event_ids)
            ]
        )
        catch_up(spark, source, lake, state_partitions=2)
    existing_files = list_data_files(output)
    catch_up(spark, source, lake, state_partitions=2)
    assert list_data_files(output) == existing_files
    assert (lake.bronze.read(spark).count(), lake.silver.read(spark).count()) == (5, 3)
    assert collect_multiset(lake.gold.read(spark), *GOLD_SCHEMA.names) == {
        (at(), at(10), "view", 3): 1
    }


def test_layer_failure_stops_all_queries_and_is_reported(
    spark, topic, output, tmp_path
):
    queries = start_live(
        spark,
        FolderTopic(topic.table.path),
        Lakehouse(output),
        timedelta(seconds=0.1),
        2,
    )
    # The corrupt file is synthetic test data.
    (tmp_path / "topic" / "part-damaged.parquet").write_bytes(b"not Parquet")
    with pytest.raises(StreamingQueryException, match="part-damaged") as exc_info:
        supervise(*queries)
    assert exc_info.value.__notes__[0].endswith("checkpoints/bronze")
    assert not any(query.isActive for query in queries)


def test_snapshots_are_numbered_by_micro_batch_and_immutable(
    spark, tmp_path, output, run
):
    silver = FileStreamSource(spark, tmp_path / "silver", SILVER_SCHEMA)
    snapshot_log = snapshot_table(output)
    existing_files = set()
    for rows in ([make_silver_row("a", at())], [make_silver_row("b", at(10))]):
        silver.add(rows)
        await_completion(start_snapshot_log(silver.stream, snapshot_log, run))
        assert existing_files < list_data_files(output)
        existing_files = list_data_files(output)
    assert set(
        collect_multiset(snapshot_log.read(spark), "batch_no", "window_start")
    ) == {(0, at()), (1, at()), (1, at(10))}


def test_finalized_windows_are_evicted_from_state_and_epoch_aligned(
    spark, arrivals, output, run, state_rows
):
    finalized_counts = count_log_table(output)
    window_duration = timedelta(minutes=11)
    arrivals.add(
        [make_arrival(minute, 0, "a", at(minute)) for minute in (*range(30), 600)]
    )
    assert state_rows(
        start_finalized_counts(arrivals.stream, finalized_counts, run, window_duration)
    ) == [1]
    expected_df = count_by_window(
        arrivals.table.read(spark).filter("arrival_id < 600"), window_duration
    )
    assert collect_multiset(finalized_counts.read(spark)) == collect_multiset(
        expected_df
    )


def test_sessions_are_merged_by_out_of_order_event_then_evicted(
    spark, arrivals, output, run, state_rows
):
    sessions = Table(output, SESSION_SCHEMA)
    arrivals.add([make_arrival(1, 0, "a", at(0)), make_arrival(2, 0, "b", at(19))])
    await_completion(start_closed_sessions(arrivals.stream, sessions, run))
    arrivals.add(
        [
            make_arrival(3, 1, "c", at(10)),
            make_arrival(4, 1, "anonymous", at(39), user_id=None),
        ]
    )
    assert state_rows(start_closed_sessions(arrivals.stream, sessions, run)) == [0]
    assert collect_multiset(sessions.read(spark)) == {(1, at(0), at(19), 3): 1}


def test_dedup_state_is_bounded_and_written_incrementally(spark, arrivals, run):
    for batch_no in range(6):
        arrivals.add(
            [make_arrival(batch_no, batch_no, f"id {batch_no}", at(15 * batch_no))]
        )
        await_completion(
            start_bounded_dedup(arrivals.stream, lambda dedup_result, batch: None, run)
        )
    state_df = spark.read.parquet(f"{run.checkpoint}/remembered/*")
    assert collect_sorted_values(state_df, "event_id") == ["id 3", "id 4", "id 5"]


def test_dedup_state_excludes_ids_that_expire_within_their_batch(spark, arrivals, run):
    emitted_ids = []

    def record_emitted_ids(dedup_result, _batch):
        emitted_ids.append(collect_sorted_values(dedup_result.firsts, "event_id"))

    event_times = {
        "expired": at(0),
        "just expired": at(40),
        "kept": at(40) + timedelta(microseconds=1),
        "newest": at(60),
    }
    arrivals.add(
        [
            make_arrival(i, 0, event_id, event_times[event_id])
            for i, event_id in enumerate(event_times)
        ]
    )
    await_completion(start_bounded_dedup(arrivals.stream, record_emitted_ids, run))
    assert collect_sorted_values(
        spark.read.parquet(f"{run.checkpoint}/remembered/*"), "event_id"
    ) == ["kept", "newest"]
    arrivals.add(
        [
            make_arrival(i, 1, event_id, at(55))
            for i, event_id in enumerate(event_times, 10)
        ]
    )
    await_completion(start_bounded_dedup(arrivals.stream, record_emitted_ids, run))
    assert emitted_ids == [list(event_times), ["expired", "just expired"]]


def test_silver_state_store_contains_only_event_ids(spark, topic, output, run):
    topic.add([make_message(0, make_payload("a", at()))])
    await_completion(start_cleanse(topic.stream, silver_table(output), run))
    (state,) = spark.read.format("statestore").load(run.checkpoint).collect()
    assert (tuple(state.key), tuple(state.value)) == (("a",), (None,))


@pytest.mark.parametrize("forget_ids", [False, True])
def test_future_event_is_quarantined_and_later_batches_reach_gold(
    spark, topic, output, forget_ids
):
    lake = Lakehouse(output)
    source = FolderTopic(topic.table.path)
    guard = WatermarkGuard(lake.aside, rules=message_rules(), forget_ids=forget_ids)
    batches = [
        [
            make_payload("a", at(30)),
            make_payload("fast", at(days=3650)),
            b"junk",
            make_payload("odd", at(39), "scroll"),
        ],
        [
            make_payload("b", at(21)),
            make_payload("late", at(20)),
            make_payload("a", at(31)),
            make_payload("fast", at(40)),
        ],
    ]
    for batch_no, payloads in enumerate(batches):
        topic.add(
            [
                make_message(10 * batch_no + i, payload, at(30))
                for i, payload in enumerate(payloads)
            ]
        )
        catch_up(spark, source, lake, 2, guard)
    for layer in ("bronze", "silver", "gold"):
        delete_last_commit(Run(lake.checkpoints).below(layer))
    catch_up(spark, source, lake, 2, guard)
    assert collect_sorted_values(lake.silver.read(spark), "event_id") == [
        "a",
        "b",
        "fast",
    ]
    assert collect_multiset(lake.aside.read(spark), "offset", "status") == Counter(
        [
            (1, "future"),
            (2, "invalid"),
            (3, "unknown_type"),
            (11, "late"),
            (12, "duplicate"),
        ]
    )
    assert collect_multiset(
        lake.gold.snapshot(spark), "window_start", "event_count"
    ) == {(at(m), 1): 1 for m in (20, 30, 40)}


@pytest.mark.parametrize("forget_ids", [False, True])
def test_duplicates_and_null_ids_are_stored_or_quarantined_with_raw_payload(
    spark, topic, output, run, forget_ids
):
    silver = silver_table(output)
    guard = WatermarkGuard(quarantine_table(f"{output}_aside"), forget_ids=forget_ids)
    original = make_payload("a", at(0))
    duplicate = make_payload("a", at(1))
    # The malformed payloads are synthetic test data. Each file is read by a separate task.
    topic.add(
        [make_message(0, original)] * 3
        + [make_message(1, duplicate), make_message(2, b"junk"), make_message(3, None)]
    )
    topic.add(
        [
            make_message(0, original),
            make_message(3, None),
            make_message(4, b""),
            make_message(None, make_payload("", at()), partition=None),
        ]
    )
    await_completion(start_single_hop(topic.stream, silver, run, guard))
    for rows in ([], [make_message(0, original)] * 2):
        topic.add(rows)
        await_completion(start_single_hop(topic.stream, silver, run, guard))
    assert collect_multiset(silver.read(spark), "event_id", "timestamp") == Counter(
        [("a", at(0)), ("", at(0)), (None, None)]
    )
    quarantined_df = guard.aside.read(spark)
    assert collect_multiset(quarantined_df, "offset", "value") == {
        (0, original): 5,
        (1, duplicate): 1,
        (3, None): 2,
        (4, b""): 1,
    }
    assert collect_multiset(quarantined_df, "status") == {("duplicate",): 9}


def test_watermark_guard_reads_and_parses_each_message_once(spark, topic, output, run):
    topic.add(
        [make_message(offset, make_payload(str(offset), at())) for offset in range(5)]
    )
    query = start_cleanse(
        topic.stream,
        silver_table(output),
        run,
        WatermarkGuard(quarantine_table(f"{output}_aside")),
    )
    await_completion(query)
    assert query.lastProgress.numInputRows == 5


@pytest.mark.parametrize("forget_ids", [False, True])
def test_batch_watermark_and_dates_are_computed_in_one_pass(
    spark, topic, output, run, monkeypatch, forget_ids
):
    silver = silver_table(output)
    guard = WatermarkGuard(quarantine_table(f"{output}_aside"), forget_ids=forget_ids)
    silver.append(
        make_df(spark, [make_silver_row("old", at(-1)), (None,) * 5], SILVER_SCHEMA)
    )
    # The malformed payload is synthetic test data. Only a duplicate advances the watermark past the late event.
    batches = [
        [
            make_payload("old", at(-2)),
            b"junk",
            make_payload("", at(0)),
            make_payload("a", at(1)),
        ],
        [make_payload("a", at(60))],
        [make_payload("late", at(50))],
    ]
    collect_calls = []
    original_collect = type(topic.stream).collect
    monkeypatch.setattr(
        type(topic.stream),
        "collect",
        lambda df: collect_calls.append(df) or original_collect(df),
    )
    for batch_no, payloads in enumerate(batches):
        topic.add(
            [
                make_message(10 * batch_no + i, payload, at(60))
                for i, payload in enumerate(payloads)
            ]
        )
        await_completion(start_single_hop(topic.stream, silver, run, guard))
    assert collect_multiset(silver.read(spark), "event_id", "timestamp") == Counter(
        [("old", at(-1)), (None, None), ("", at(0)), ("a", at(1))]
    )
    assert collect_multiset(guard.aside.read(spark), "offset", "status") == Counter(
        [(10, "duplicate"), (20, "late")]
    )
    assert len(collect_calls) == len(batches)


def test_watermark_guard_shuffles_each_payload_once(spark, topic, output, run):
    silver = silver_table(output)
    guard = WatermarkGuard(quarantine_table(f"{output}_aside"))
    # The synthetic padding is incompressible, so shuffled payloads show up in the shuffle write metric.
    paddings = [
        b64encode(Random(offset).randbytes(6000)).decode() for offset in range(200)
    ]
    payloads = [
        make_payload(str(offset % 190), at(), padding=padding)
        for offset, padding in enumerate(paddings)
    ]
    topic.add(
        [make_message(offset, payload) for offset, payload in enumerate(payloads)]
    )
    bytes_before = sum_task_metric(spark, "shuffleBytesWritten")
    await_completion(start_cleanse(topic.stream, silver, run, guard))
    assert (
        0
        < sum_task_metric(spark, "shuffleBytesWritten") - bytes_before
        < 1.2 * sum(map(len, payloads))
    )
    assert silver.read(spark).count() == 190
    assert collect_sorted_values(guard.aside.read(spark), "value") == sorted(
        payloads[190:]
    )


def test_future_event_in_silver_does_not_finalize_windows(spark, tmp_path, output, run):
    silver = FileStreamSource(spark, tmp_path / "silver", SILVER_SCHEMA)
    gold = gold_table(output)
    for rows in (
        [make_silver_row("a", at()), make_silver_row("fast", at(days=100_000))],
        [make_silver_row("b", at(1))],
    ):
        silver.add(rows)
        await_completion(
            start_counts(
                split_future_events(silver.stream)[0],
                gold,
                run,
                delay=timedelta(minutes=10),
            )
        )
    assert collect_multiset(gold.read(spark), "window_start", "event_count") == {
        (at(), 2): 1
    }


@pytest.mark.parametrize(
    ("start", "open_table", "written"),
    [
        (start_counts, gold_table, 4),
        (start_profiles, profile_table, 1),
        (start_click_conversions, conversion_table, 1),
    ],
)
def test_small_batch_has_low_write_amplification(
    spark, tmp_path, output, run, start, open_table, written
):
    def make_session_rows(user_id: int, event_time) -> list[tuple]:
        return [
            make_silver_row(
                f"{user_id} {event_time} {event_type}", event_time, event_type, user_id
            )
            for event_type in ("click", "purchase")
        ]

    silver = FileStreamSource(spark, tmp_path / "silver", SILVER_SCHEMA)
    for rows in (
        [
            row
            for user_id in range(200)
            for row in make_session_rows(user_id, at(days=-(user_id % 10)))
        ],
        make_session_rows(0, at(60)),
    ):
        existing_files = list_data_files(output)
        silver.add(rows)
        await_completion(start(silver.stream, open_table(output), run))
    assert (
        spark.read.parquet(*map(str, list_data_files(output) - existing_files)).count()
        == written
    )


def test_compaction_removes_outdated_profiles(spark, tmp_path, output, run):
    silver = FileStreamSource(spark, tmp_path / "silver", SILVER_SCHEMA)
    profiles = profile_table(output)
    row_counts = []
    for batch_no in range(3):
        silver.add([make_silver_row(str(batch_no), at(batch_no))])
        await_completion(start_profiles(silver.stream, profiles, run, fold_every=3))
        assert collect_sorted_values(profiles.read(spark), "event_count") == [
            batch_no + 1
        ]
        row_counts.append(profiles.stored.read(spark).count())
    assert row_counts == [1, 2, 1]
