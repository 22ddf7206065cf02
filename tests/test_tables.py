"""Tests for tables, topics, scoped session settings and scratch directories."""

import json
from collections import Counter
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import (
    col,
    collect_list,
    date_from_unix_date,
    lit,
    md5,
    sort_array,
)

from sluicebox.model import EVENT_SCHEMA, SILVER_SCHEMA
from sluicebox.operators.parsing import parse_messages
from sluicebox.plans.workspace import read_appended_since
from sluicebox.session import scoped_settings, create_scratch_dir, get_shared_dir
from sluicebox.sources.layers import silver_table
from sluicebox.sources.table import BatchId, DeltaTable, Table, open_table
from sluicebox.sources.topic import FolderTopic, KafkaTopic, publish
from tests.support import (
    at,
    list_data_files,
    make_df,
    collect_multiset,
    make_silver_row,
    arrow_to_tuples,
    collect_sorted_values,
)

ROWS = [
    make_silver_row("a", at()),
    make_silver_row("", at(days=1), ""),
    (None, None, None, None, None),
]

PARTITION_LAYOUTS = pytest.mark.parametrize("partition_by", [(), ("event_date",)])


@PARTITION_LAYOUTS
@pytest.mark.parametrize("format", ["parquet", "orc"])
def test_append_creates_table_and_preserves_existing_rows(
    spark, tmp_path, format, partition_by
):
    table = open_table(str(tmp_path / "table"), SILVER_SCHEMA, partition_by, format)
    table.append(make_df(spark, ROWS, SILVER_SCHEMA))
    table.append(make_df(spark, ROWS[:1], SILVER_SCHEMA))
    assert collect_multiset(table.read(spark)) == Counter(ROWS + ROWS[:1])


@PARTITION_LAYOUTS
def test_read_appended_since_returns_only_new_rows(spark, tmp_path, partition_by):
    table = Table(str(tmp_path), SILVER_SCHEMA, partition_by)
    table.append(make_df(spark, ROWS, SILVER_SCHEMA))
    snapshot_df = table.read(spark)
    assert read_appended_since(snapshot_df, table).isEmpty()
    table.append(make_df(spark, ROWS[:1], SILVER_SCHEMA))
    assert collect_multiset(read_appended_since(snapshot_df, table)) == Counter(
        ROWS[:1]
    )


@PARTITION_LAYOUTS
def test_batch_retry_appends_only_missing_rows_without_rewriting_files(
    spark, tmp_path, partition_by
):
    table = Table(str(tmp_path), SILVER_SCHEMA, partition_by)
    batch_id = BatchId("job", 1)
    table.append_once(make_df(spark, ROWS[:1], SILVER_SCHEMA), batch_id)
    initial_files = list_data_files(tmp_path)
    for _ in range(2):
        table.append_once(make_df(spark, ROWS * 2, SILVER_SCHEMA), batch_id)
    assert collect_multiset(table.read(spark)) == Counter(ROWS * 2)
    assert initial_files <= list_data_files(tmp_path)


def test_different_writer_or_batch_number_is_not_treated_as_retry(spark, tmp_path):
    table = Table(str(tmp_path), SILVER_SCHEMA)
    for batch_id in (BatchId("job", 10), BatchId("job", 1), BatchId("other", 1)):
        table.append_once(make_df(spark, ROWS, SILVER_SCHEMA), batch_id)
    assert collect_multiset(table.read(spark)) == Counter(ROWS * 3)


def test_append_does_not_commit_orphaned_files_from_interrupted_write(spark, tmp_path):
    orphaned_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202501010000_0001_m_000000"
    )
    make_df(spark, ROWS, SILVER_SCHEMA).write.parquet(str(orphaned_task_dir))
    table = Table(str(tmp_path), SILVER_SCHEMA)
    table.append(make_df(spark, ROWS, SILVER_SCHEMA))
    assert collect_multiset(table.read(spark)) == Counter(ROWS)


def test_append_splits_large_partition_and_coalesces_small_partition(spark, tmp_path):
    day_col = date_from_unix_date((col("id") % 10_000 == 0).cast("int")).alias("day")
    skewed_df = spark.range(400_000, numPartitions=8).select(
        md5(col("id").cast("string")).alias("text"), day_col
    )
    Table(str(tmp_path), skewed_df.schema, ("day",)).append(skewed_df)
    assert len(list_data_files(tmp_path / "day=1970-01-01")) >= 4
    assert len(list_data_files(tmp_path / "day=1970-01-02")) == 1


def test_append_rejects_mismatched_column_types(spark, tmp_path):
    wrong_type_df = make_df(spark, ROWS, SILVER_SCHEMA).withColumn("user_id", lit("7"))
    with pytest.raises(TypeError, match="user_id:string"):
        silver_table(str(tmp_path)).append(wrong_type_df)


def test_partitioned_append_rejects_existing_unpartitioned_files(spark, tmp_path):
    Table(str(tmp_path), SILVER_SCHEMA).append(make_df(spark, ROWS, SILVER_SCHEMA))
    with pytest.raises(ValueError, match="outside its event_date partitions"):
        silver_table(str(tmp_path)).append(make_df(spark, ROWS, SILVER_SCHEMA))
    assert collect_multiset(silver_table(str(tmp_path)).read(spark)) == Counter(ROWS)


def test_overwrite_rejects_non_table_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ValueError, match="something other"):
            Table(str(path), SILVER_SCHEMA).overwrite(
                make_df(spark, ROWS, SILVER_SCHEMA)
            )
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_reading_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        silver_table(str(tmp_path / "missing")).read(spark)


def test_events_round_trip_through_publish_and_parse(spark, tmp_path):
    events = [
        (None, None, at(), "a"),
        (-1, 'é "\\\n😀', at(1), ""),
        (-1, 'é "\\\n😀', at(1), ""),
    ]
    topic = FolderTopic(str(tmp_path / "topic"), "clicks")
    publish(make_df(spark, events, EVENT_SCHEMA), topic)
    messages_df = topic.table.read(spark)
    assert collect_multiset(
        parse_messages(messages_df), *EVENT_SCHEMA.names
    ) == Counter(events)
    assert set(collect_multiset(messages_df, "topic", "key")) == {("clicks", None)}
    assert all(
        list(json.loads(value)) == EVENT_SCHEMA.names
        for value in collect_sorted_values(messages_df, "value")
    )


def test_offsets_are_contiguous_across_publish_calls(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    events_df = make_df(
        spark, [(1, "view", at(), str(i)) for i in range(30)], EVENT_SCHEMA
    )
    publish(events_df.repartition(2), topic)
    publish(events_df.repartition(3), topic)
    offsets_df = (
        topic.table.read(spark)
        .groupBy("partition")
        .agg(sort_array(collect_list("offset")))
    )
    offsets_by_partition = dict(arrow_to_tuples(offsets_df.toArrow()))
    assert sum(map(len, offsets_by_partition.values())) == 60
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def test_kafka_topic_reads_from_earliest_offsets():
    assert KafkaTopic("broker.example:9092", max_messages=100).read_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "user_events",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100",
    }


def test_delta_format_returns_delta_table():
    assert isinstance(silver_table("/lake/silver", "delta"), DeltaTable)


def test_scoped_settings_are_restored_and_respect_user_config(spark):
    user_set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with scoped_settings(spark, preferred={user_set_key: "3", unset_key: "5"}):
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_overlapping_scopes_restore_original_setting(spark):
    key = "spark.sql.shuffle.partitions"
    with ExitStack() as stack:
        with scoped_settings(spark, {key: "3"}):
            stack.enter_context(scoped_settings(spark, {key: "3"}))
    assert spark.conf.get(key) == "8"


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_dir(spark, "test")
    second_dir = create_scratch_dir(spark, "test")
    assert first_dir != second_dir
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(second_dir).parent == Path(checkpoint_dir)


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
