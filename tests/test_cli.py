"""Tests for the command-line interface."""

import signal
import subprocess
import sys
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import sluicebox
from sluicebox.cli import COMMANDS, main
from sluicebox.cli.options import open_topic
from sluicebox.plans import sql
from sluicebox.plans.catalogue import PLANS, get_reference_sql
from sluicebox.plans.workspace import ARRIVALS, BRONZE, OUTBOX, SILVER, TOPIC
from sluicebox.sources.layers import count_log_table
from sluicebox.sources.topic import KafkaTopic
from tests.support import query_duckdb, assert_matches_sql

PROJECT_ROOT = Path(sluicebox.__file__).parents[1]


@pytest.fixture
def call(spark, tmp_path):
    """Return a function that runs a CLI command in the test's Spark session, expanding `@` to `tmp_path`."""

    def run_command(line: str) -> None:
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in line.split()], spark) == 0
        )

    return run_command


def test_commands_process_events_through_all_layers(
    spark, awkward_data, tmp_path, call, capsys
):
    once_flags = "--once --state-partitions 2"
    call(
        f"publish --source {OUTBOX.table(awkward_data).path} --destination @topic --topic clicks"
    )
    call(
        f"bronze --source @topic --table @bronze --checkpoint @c1 --audit {once_flags}"
    )
    call("compact --source @bronze --table @compacted")
    call(
        f"silver --source @compacted --table @silver --checkpoint @c2 --fields device:string {once_flags}"
    )
    call(
        f"gold --source @silver --table @log --checkpoint @c3 --keep snapshots {once_flags}"
    )
    call("dashboard --source @log --table @dashboard")
    call("backfill --source @bronze --table @silver --from-date 2025-01-01")
    call("redate --table @silver")
    call("recount --source @silver --table @gold --window 60")
    call("history --source @log --table @history")
    call("as-of 5 --source @log")
    spark.createDataFrame([(-999,)], "user_id int").write.parquet(
        str(tmp_path / "users")
    )
    call("retract --users @users --silver @silver --gold @gold --window 60")
    call("report daily-counts --source @silver --table @daily")
    call("preview --source @bronze --rows 1")

    def read_table(name):
        return spark.read.parquet(str(tmp_path / name))

    assert "clicks" in capsys.readouterr().out
    assert (
        "ingested_at" in read_table("compacted").columns
        and "device" in read_table("silver").columns
    )
    valid_ids_query = "SELECT DISTINCT event_id FROM outbox_events WHERE event_type IS NOT NULL AND epoch(timestamp) >= 0"
    for name in ("dashboard", "history", "gold", "daily"):
        assert (
            read_table(name).agg(F.sum("event_count")).first()[0]
            == query_duckdb(awkward_data, valid_ids_query).num_rows
        )


@pytest.mark.parametrize(
    ("line", "source"),
    [
        ("single-hop", TOPIC),
        ("single-hop --delay 10 --forget-ids", TOPIC),
        ("silver --delay 10 --rule guest user_id!=731", BRONZE),
        ("bronze --skip-stored", TOPIC),
        ("quarantine --rejected @rejected", BRONZE),
        ("gold --delay 10", SILVER),
        ("gold --keep closed", SILVER),
        ("gold --keep changes", SILVER),
        ("sliding", SILVER),
        ("profiles", SILVER),
        ("conversions", SILVER),
        ("rules --aside @aside --rule has_user user_id>0", ARRIVALS),
        ("clock-guard --aside @aside", ARRIVALS),
        ("sessions", ARRIVALS),
        ("batch-report", ARRIVALS),
    ],
)
def test_streaming_command_populates_output_table(
    spark, awkward_data, tmp_path, call, line, source
):
    path = source.table(awkward_data).path
    call(
        f"{line} --source {path} --table @table --checkpoint @checkpoint --once --state-partitions 2"
    )
    assert not spark.read.parquet(str(tmp_path / "table")).isEmpty()


def test_merges_arrivals_by_id_by_key_and_as_corrections(
    spark, awkward_data, tmp_path, call
):
    query = f"WITH {sql.ARRIVALS} SELECT DISTINCT {{}} FROM valid_arrivals"
    merge_keys = {
        "merge --match true": "event_id",
        "merge": "event_id, event_date",
        "correct": "event_id, event_date",
    }
    for line, key in merge_keys.items():
        call(f"{line} --source {ARRIVALS.table(awkward_data).path} --table @silver")
        stored_keys_df = spark.read.parquet(str(tmp_path / "silver")).select(
            key.split(", ")
        )
        assert_matches_sql(stored_keys_df, awkward_data, query.format(key))


@pytest.mark.parametrize("line", ["silver", "single-hop", "gold --delay 10"])
def test_rejects_rate_limit_when_splitting_backlog_would_change_result(
    awkward_data, call, line
):
    with pytest.raises(SystemExit, match="cut the backlog"):
        call(
            f"{line} --source {SILVER.table(awkward_data).path} --table @table --checkpoint @c --once --rate-limit 1"
        )


def test_bronze_throughput_audit_matches_reference_sql(
    spark, awkward_data, tmp_path, call
):
    call(f"audit throughput --source {BRONZE.table(awkward_data).path} --table @result")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        awkward_data,
        get_reference_sql("partition_throughput"),
    )


def test_plan_command_writes_output(spark, awkward_data, tmp_path, call):
    call(f"plan daily_metrics --data {awkward_data} --output @result")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        awkward_data,
        get_reference_sql("daily_metrics"),
    )


def test_every_command_and_plan_is_documented():
    readme, plans_doc = (
        (PROJECT_ROOT / name).read_text() for name in ("README.md", "docs/plans.md")
    )
    assert [
        command.name for command in COMMANDS if f"`{command.name}`" not in readme
    ] == []
    assert [name for name in PLANS if f"`{name}`" not in plans_doc] == []


def test_open_topic_returns_kafka_topic_for_kafka_url():
    assert open_topic("kafka://a.example:1,b.example:2", "t", 5) == KafkaTopic(
        "a.example:1,b.example:2", "t", 5
    )


def test_medallion_pipeline_stops_cleanly_on_sigint_and_resumes(
    spark, awkward_data, tmp_path, call
):
    line = f"medallion --source {TOPIC.table(awkward_data).path} --root {tmp_path}/lake --state-partitions 2"
    log_file = tmp_path / "log"
    silver_offsets = tmp_path / "lake" / "checkpoints" / "silver" / "offsets"

    def has_started() -> bool:
        return (
            "bronze batch 0:" in log_file.read_text()
            and (silver_offsets / "0").exists()
        )

    with log_file.open("w") as log:
        process = subprocess.Popen(
            [sys.executable, "-m", "sluicebox", *line.split()],
            cwd=PROJECT_ROOT,
            stderr=log,
        )
    try:
        deadline = time.monotonic() + 180
        while (
            not has_started() and process.poll() is None and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        assert has_started()
        process.send_signal(signal.SIGINT)
        assert process.wait(timeout=120) == 130
    finally:
        process.kill()
    assert "was interrupted" in log_file.read_text()

    call(f"{line} --once")
    gold_df = count_log_table(f"{tmp_path}/lake/gold").read(spark)
    assert_matches_sql(gold_df, awkward_data, get_reference_sql("medallion_end_to_end"))
