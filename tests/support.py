"""Test helpers for building small inputs, comparing results and simulating job failures."""

import json
import uuid
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluicebox.plans.workspace import INPUTS
from sluicebox.sources.table import Table
from sluicebox.streaming.runner import Run

MIDNIGHT = datetime(2025, 3, 30, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
UTC_TIME = pa.timestamp("us", "UTC")


def at(minutes: float = 0, days: int = 0) -> datetime:
    return MIDNIGHT + timedelta(days=days, minutes=minutes)


def make_payload(
    event_id, event_time: datetime, event_type="view", user_id=1, **extra_fields
) -> bytes:
    fields = {
        "user_id": user_id,
        "event_type": event_type,
        "timestamp": int(event_time.timestamp()),
    }
    return json.dumps({**fields, "event_id": event_id, **extra_fields}).encode()


def make_message(
    offset: int, value: bytes | None, sent_at: datetime = MIDNIGHT, partition: int = 0
) -> tuple:
    return (None, value, "user_events", partition, offset, sent_at, 0)


def make_silver_row(
    event_id, event_time: datetime, event_type="view", user_id=1, misdated_by: int = 0
) -> tuple:
    return (
        user_id,
        event_type,
        event_time,
        event_id,
        event_time.date() + timedelta(days=misdated_by),
    )


def make_arrival(
    arrival_id: int,
    batch_no: int,
    event_id,
    event_time: datetime | None,
    event_type="view",
    user_id=1,
) -> tuple:
    return (
        arrival_id,
        batch_no,
        event_time or MIDNIGHT,
        user_id,
        event_type,
        event_time,
        event_id,
    )


def to_arrow(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def arrow_to_tuples(table: pa.Table, times_as: pa.DataType = UTC_TIME) -> list[tuple]:
    """Convert an Arrow table to row tuples, casting all timestamp columns to `times_as`."""
    columns = [
        column.cast(times_as) if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame's rows as a multiset, selecting only `columns` if given."""
    return Counter(arrow_to_tuples((df.select(*columns) if columns else df).toArrow()))


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return sorted(value for (value,) in arrow_to_tuples(df.select(column).toArrow()))


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for source in INPUTS:
            connection.read_parquet(source.table(data_dir).path).create_view(
                source.name
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the schema and rows match a DuckDB query, ignoring row order and float rounding errors."""
    actual = df.toArrow()
    expected = query_duckdb(data_dir, query)

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    def get_sorted_rows(table: pa.Table) -> list[tuple]:
        rows = arrow_to_tuples(table, times_as=pa.int64())
        return sorted(
            rows,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    assert get_column_types(actual) == get_column_types(expected)
    expected_rows = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in get_sorted_rows(expected)
    ]
    assert get_sorted_rows(actual) == expected_rows


def list_data_files(path: str | Path) -> set[Path]:
    return set(Path(path).rglob("part-*"))


def sum_task_metric(spark: SparkSession, name: str) -> int:
    """Return the sum of a metric, such as `shuffleBytesWritten`, over all tasks run by a local session."""
    metrics = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return metrics.metricRegistry().counter(name).getCount()


class FileStreamSource:
    """A streaming source directory to which tests add Parquet files one at a time."""

    def __init__(self, spark: SparkSession, directory: Path, schema: StructType):
        directory.mkdir(parents=True, exist_ok=True)
        self.table = Table(str(directory), schema)
        self.stream = self.table.stream(spark)

    def add(self, rows: list[tuple]) -> None:
        file_name = f"part-{uuid.uuid4().hex}.parquet"
        temp_path = Path(self.table.path) / f".{file_name}"
        pq.write_table(to_arrow(rows, self.table.schema), temp_path)
        temp_path.rename(temp_path.with_name(file_name))


def delete_last_commit(run: Run) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the write, so the batch is retried."""
    commits_dir = Path(run.checkpoint.removeprefix("file:")) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
