"""Recorded input tables for plans, and the scratch workspace in which plans run their jobs."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from sluicebox.functions.clock import period_number, shift_timestamp
from sluicebox.maintenance.reports import Report
from sluicebox.model import (
    ARRIVAL_SCHEMA,
    EVENT_SCHEMA,
    GOLD_SCHEMA,
    MESSAGE_SCHEMA,
    SILVER_SCHEMA,
)
from sluicebox.operators.quality import is_valid
from sluicebox.session import materialize, create_scratch_dir
from sluicebox.sources.files import Location
from sluicebox.sources.layers import silver_table
from sluicebox.sources.recording import Recording
from sluicebox.sources.table import Table
from sluicebox.streaming.runner import Job, Run, replay

# Input bytes per state partition: the minimum that justifies a core, and the target maximum.
_SMALL_PARTITION = 1 << 20
_LARGE_PARTITION = 128 << 20

# The Unix epoch fell on a Thursday, so this offset aligns weeks to Monday.
_SINCE_MONDAY = timedelta(days=3)


@dataclass(frozen=True)
class InputTable:
    """A recorded table, stored as the file or directory `NAME.parquet` in the data directory."""

    name: str
    schema: StructType
    may_be_partitioned_by: tuple[str, ...] = ()

    def table(self, data_dir: str) -> Table:
        return Table(
            f"{str(data_dir).rstrip('/')}/{self.name}.parquet",
            self.schema,
            self.may_be_partitioned_by,
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.table(data_dir).read(spark)

    def size(self, spark: SparkSession, data_dir: str) -> int:
        return Location(spark, self.table(data_dir).path).size()


OUTBOX = InputTable("outbox_events", EVENT_SCHEMA)
TOPIC = InputTable("topic_messages", MESSAGE_SCHEMA)
BRONZE = InputTable("bronze_messages", MESSAGE_SCHEMA)
ARRIVALS = InputTable("event_batches", ARRIVAL_SCHEMA)
SILVER = InputTable("silver_events", SILVER_SCHEMA, ("event_date",))
GOLD_LOG = InputTable("gold_snapshots", GOLD_SCHEMA)

INPUTS = (OUTBOX, TOPIC, BRONZE, ARRIVALS, SILVER, GOLD_LOG)


class Workspace:
    """The inputs of a single plan run, and a new shared directory for its tables and checkpoints."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.root = create_scratch_dir(spark, "plan")

    def read(self, source: InputTable) -> DataFrame:
        return source.read(self.spark, self.data_dir)

    def stream(self, source: InputTable) -> DataFrame:
        return source.table(self.data_dir).stream(self.spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType, *partition_by: str) -> Table:
        return Table(self.path(name), schema, partition_by)

    def write_report(self, report: Report) -> DataFrame:
        """Write a report computed from the recorded silver rows, and read it back."""
        return report.write(self.read(SILVER), self.path("report")).read(self.spark)

    def silver_copy(self) -> Table:
        """Copy the recorded silver rows into a partitioned table that a job can modify."""
        target_table = silver_table(self.path("silver"))
        target_table.append(self.read(SILVER))
        return target_table

    def run(self, source: InputTable) -> Run:
        """Return the settings to process `source` once, scaling the number of state partitions to its size."""
        size_bytes = source.size(self.spark, self.data_dir)
        cores = self.spark.sparkContext.defaultParallelism
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(
            2,
            min(cores, size_bytes // _SMALL_PARTITION),
            min(shuffle_partitions, size_bytes // _LARGE_PARTITION),
        )
        return Run(self.path("checkpoint"), state_partitions=num_partitions)

    def recorded_batches(self) -> Recording:
        """Return the recorded arrivals, batched by `batch_no`."""
        return Recording(self.read(ARRIVALS), self.path("recording"), col("batch_no"))

    def replay(self, job: Job) -> None:
        """Run a job on the recorded arrivals, one `batch_no` per micro-batch, restarting it partway through."""
        replay(self.recorded_batches(), job, self.run(ARRIVALS))

    def recorded_messages(self, source: InputTable, period: timedelta) -> Recording:
        """Return the recorded messages, batched by the UTC day or week (starting Monday) in which they were sent."""
        batch_no = period_number(shift_timestamp("timestamp", _SINCE_MONDAY), period)
        return Recording(self.read(source), self.path("recording"), batch_no)

    def replay_messages(self, source: InputTable, period: timedelta, job: Job) -> None:
        """Like `replay`, but run the job on `recorded_messages`."""
        replay(self.recorded_messages(source, period), job, self.run(source))

    def replay_valid(self, job: Job) -> None:
        """Like `replay`, but pass the job only the arrivals that have all required fields."""
        self.replay(lambda arrivals_df, run: job(arrivals_df.filter(is_valid()), run))


def read_appended_since(snapshot_df: DataFrame, table: Table) -> DataFrame:
    """Return the rows appended to a scratch table since `snapshot_df` was read from it. Only new files are read."""
    file_cols = [
        col(f"_metadata.{name}").alias(name)
        for name in ("file_path", "file_modification_time")
    ]
    snapshot_files_df = materialize(snapshot_df.select(file_cols).distinct())
    last_write_micros = (
        snapshot_files_df.agg(F.max(unix_micros("file_modification_time"))).first()[0]
        or 0
    )
    current_df = table.read(snapshot_df.sparkSession).select("*", *file_cols)
    recent_df = current_df.filter(
        col("file_modification_time") >= timestamp_micros(lit(last_write_micros))
    )
    return recent_df.join(snapshot_files_df, "file_path", "left_anti").select(
        table.schema.names
    )
