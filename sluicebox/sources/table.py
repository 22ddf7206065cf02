"""Path-based tables that support batch and streaming reads."""

import secrets
import time
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructType

from sluicebox.model import build_schema
from sluicebox.session import cached, materialize, scoped_settings
from sluicebox.sources.files import Location

BATCH_COLUMN = "batch_id"

# Listing local directories on the driver is far cheaper than launching a parallel listing job.
_DRIVER_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024"
}

# Adaptive query execution is required to split an oversized partition across several write tasks.
AQE_CONF = {"spark.sql.adaptive.enabled": "true"}

# Target number of tasks per write, subject to the minimum and maximum bytes per task.
_FEW_TASKS = 8
_LEAST_TASK_BYTES = 1 << 20
_MOST_TASK_BYTES = 128 << 20

# Unlike the default encoding, this one has statistics, so timestamp filters can skip row groups.
_TIMESTAMP_PUSHDOWN_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# By default, a file stream silently skips files more than a week older than the newest it has seen.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Writes with the same attempt ID share a temporary directory, so one could commit files left by a killed write.
_WRITE_ATTEMPT_KEY = "mapreduce.job.application.attempt.id"


class BatchId(NamedTuple):
    """Identifies a batch from a given writer. Stable across retries."""

    writer: str
    number: int

    def __str__(self) -> str:
        return f"{self.writer}_{self.number}"


@dataclass(frozen=True)
class Table:
    """A directory of files in one of Spark's built-in formats.

    There are no transactions, so only one writer is supported at a time, and readers may see a partially
    completed overwrite. Appends never modify existing files.
    """

    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"

    def exists(self, spark: SparkSession) -> bool:
        return Location(spark, self.path).exists()

    def is_blank(self, spark: SparkSession) -> bool:
        """Return whether the table is missing or has never been written to."""
        location = Location(spark, self.path)
        return not location.is_file() and location.count() == 0

    def create(self, spark: SparkSession) -> None:
        """Create an empty table if none exists, so that a stream can read it from the start."""
        Location(spark, self.path).make_folder()

    def with_stored_columns(self, spark: SparkSession) -> "Table":
        """Return this table extended with any extra columns in its files, so that a rewrite preserves them."""
        if self.is_blank(spark):
            return self
        reader = spark.read.format(self.format).options(
            mergeSchema="true", **self._layout_options()
        )
        known_columns = (*self.schema.names, BATCH_COLUMN)
        extra_fields = [
            field
            for field in reader.load(self.path).schema
            if field.name not in known_columns
        ]
        return replace(self, schema=build_schema(self.schema, StructType(extra_fields)))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table's current contents. Raises if the table is missing or unreadable."""
        return self._load(spark, [self.path])

    def snapshot(
        self, spark: SparkSession, timeout: timedelta = timedelta(minutes=5)
    ) -> DataFrame:
        """Return a consistent snapshot of a small table, retrying if its partitions are overwritten mid-read."""
        location = Location(spark, self.path)
        deadline = time.monotonic() + timeout.total_seconds()
        while time.monotonic() < deadline:
            # Overwriting a partition swaps its directory, which updates the table directory's modification time.
            mtime = location.modified()
            try:
                snapshot_df = materialize(self.read(spark))
                if location.modified() == mtime:
                    return snapshot_df
            except (Py4JJavaError, PySparkException):
                if location.modified() == mtime:
                    raise
        raise TimeoutError(f"{self.path} was never at rest for long enough to be read")

    def read_partitions(
        self, spark: SparkSession, values: Collection[str | None]
    ) -> DataFrame:
        """Read at least the rows in these top-level partitions (values as strings), without listing the others."""
        location = self._checked_location(spark, strictly=True)
        partition_dirs = [location / self._folder_name(value) for value in values]
        paths = [
            partition_dir.path
            for partition_dir in partition_dirs
            if partition_dir.exists()
        ]
        return self._load(spark, paths) if paths else self._no_rows(spark)

    def occupied(
        self, spark: SparkSession, values: Collection[str | None]
    ) -> list[str | None]:
        """Filter string values of the first partition column to those whose partitions may contain rows."""
        location = Location(spark, self.path)
        return [
            value for value in values if (location / self._folder_name(value)).exists()
        ]

    def partition_values(self, spark: SparkSession) -> list[str | None]:
        """Return the existing values of the first partition column (a date or a number) as strings."""
        values = [
            name.partition("=")[2]
            for name in self._checked_location(spark, strictly=True).names()
        ]
        return [None if value == _NULL_PARTITION else value for value in values]

    def stream(self, spark: SparkSession, max_files: int | None = None) -> DataFrame:
        """Stream the existing rows and all later appends, reading at most `max_files` files per micro-batch."""
        path = self.path
        if self._checked_location(spark).is_file():
            # A file stream requires a directory or a glob, so express a single file as a glob.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        data_fields = [
            field for field in self.schema if field.name not in self.partition_by
        ]
        partition_fields = [self.schema[name] for name in self.partition_by]
        reader = spark.readStream.format(self.format).schema(
            StructType(data_fields + partition_fields)
        )
        options = {
            **self._layout_options(),
            **_UNLIMITED_FILE_AGE_OPTIONS,
            **_rate_limit_options(max_files),
        }
        return reader.options(**options).load(path).select(self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append `df`, creating the table if it does not exist."""
        with self._writer(df) as writer:
            writer.mode("append").save(self.path)

    def append_once(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append `df` idempotently: a retry with the same `batch_id` writes only the missing rows.

        Each batch has its own subdirectories, which the first attempt moves into place once they are complete.
        """
        batch_table = self.by_batch()
        df = df.withColumn(BATCH_COLUMN, lit(str(batch_id))).select(
            batch_table.schema.names
        )
        batch_glob = "*/" * len(self.partition_by) + f"{BATCH_COLUMN}={batch_id}"
        if Location(df.sparkSession, self.path).count(batch_glob):
            existing_df = batch_table.read(df.sparkSession).filter(
                col(BATCH_COLUMN) == str(batch_id)
            )
            batch_table.append(df.exceptAll(existing_df))
        else:
            batch_table.replace_partitions(df)

    def by_batch(self) -> "Table":
        """Return this table with the batch subdirectories of `append_once` as its last partition column."""
        schema = build_schema(self.schema, **{BATCH_COLUMN: StringType()})
        return replace(
            self, schema=schema, partition_by=(*self.partition_by, BATCH_COLUMN)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`. Raises if the path contains unrelated files."""
        location = Location(df.sparkSession, self.path)
        data_glob = f"{self.partition_by[0]}=*" if self.partition_by else "part-*"
        if location.is_file() or location.count() > location.count(data_glob):
            raise ValueError(
                f"{self.path} holds something other than this table's files"
            )
        with self._writer(df) as writer:
            writer.mode("overwrite").option("partitionOverwriteMode", "static").save(
                self.path
            )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Existing files remain until all tasks have finished, so `df` may be derived from them.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")
        with self._writer(df) as writer:
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
                self.path
            )

    def empty_partitions(self, spark: SparkSession, dates: Iterable[date]) -> None:
        """Truncate the given partitions of a date-partitioned table."""
        (column,) = self.partition_by
        empty_df = self._no_rows(spark).drop(column)
        for day in dates:
            Table(
                f"{self.path}/{column}={day}", empty_df.schema, format=self.format
            ).overwrite(empty_df)

    def _load(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        listing_conf = (
            _DRIVER_LISTING_CONF if self._checked_location(spark).is_local() else None
        )
        options = (
            self._layout_options() if paths == [self.path] else {"basePath": self.path}
        )
        with scoped_settings(spark, preferred=listing_conf):
            return spark.read.load(paths, self.format, self.schema, **options).select(
                self.schema.names
            )

    def _no_rows(self, spark: SparkSession) -> DataFrame:
        return spark.range(0).select(
            [lit(None).cast(f.dataType).alias(f.name) for f in self.schema]
        )

    def _folder_name(self, value: str | None) -> str:
        return f"{self.partition_by[0]}={value or _NULL_PARTITION}"

    def _data_partitions(self) -> list[str]:
        return [name for name in self.partition_by if name != BATCH_COLUMN]

    def _layout_options(self) -> dict[str, str]:
        # An unpartitioned table stores every column in its files, so any subdirectory layout is allowed.
        return {} if self.partition_by else {"recursiveFileLookup": "true"}

    def _checked_location(
        self, spark: SparkSession, strictly: bool = False
    ) -> Location:
        # Spark silently ignores files located alongside partition directories.
        location = Location(spark, self.path)
        if self._data_partitions():
            # Count entries first so that a concurrently added partition is not mistaken for an unexpected file.
            entry_count = location.count()
            partition_count = location.count(f"{self.partition_by[0]}=*")
            if (strictly or partition_count) and entry_count > partition_count:
                raise ValueError(
                    f"{self.path} holds files outside its {self.partition_by[0]} partitions"
                )
        return location

    @contextmanager
    def _writer(self, df: DataFrame) -> Iterator[DataFrameWriter]:
        spark = df.sparkSession
        df = df.select(self.schema.names)
        actual = df.schema.simpleString()
        expected = self.schema.simpleString()
        if actual != expected:
            raise TypeError(f"{self.path} stores {expected}, not {actual}")
        self._checked_location(spark, strictly=True)
        with scoped_settings(
            spark,
            required=AQE_CONF,
            preferred={**_TIMESTAMP_PUSHDOWN_CONF, **_task_size_conf(df)},
        ):
            if self._data_partitions():
                df = df.hint("rebalance", *self._data_partitions())
            writer = df.write.format(self.format).partitionBy(*self.partition_by)
            yield writer.option(_WRITE_ATTEMPT_KEY, secrets.randbits(31))


@dataclass(frozen=True)
class DeltaTable(Table):
    """A `Table` backed by Delta Lake, where each write is a transaction. Requires the Delta connector."""

    format: str = "delta"

    def exists(self, spark: SparkSession) -> bool:
        return Location(spark, f"{self.path}/_delta_log").exists()

    def create(self, spark: SparkSession) -> None:
        if not self.exists(spark):
            self.append(self._no_rows(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.format).load(self.path).to(self.schema)

    def read_partitions(
        self, spark: SparkSession, values: Collection[str | None]
    ) -> DataFrame:
        return self.read(spark)

    def occupied(
        self, spark: SparkSession, values: Collection[str | None]
    ) -> list[str | None]:
        return list(values)

    def partition_values(self, spark: SparkSession) -> list[str | None]:
        values_df = (
            self.read(spark).select(col(self.partition_by[0]).cast("string")).distinct()
        )
        return [value for (value,) in values_df.toLocalIterator()]

    def stream(self, spark: SparkSession, max_files: int | None = None) -> DataFrame:
        reader = spark.readStream.format(self.format).options(
            **_rate_limit_options(max_files)
        )
        return reader.load(self.path).select(self.schema.names)

    def append(self, df: DataFrame) -> None:
        with self._writer(df) as writer:
            writer.mode("append").option("mergeSchema", "true").save(self.path)

    def append_once(self, df: DataFrame, batch_id: BatchId) -> None:
        with cached(df) as cached_df, self._writer(cached_df) as writer:
            # Delta skips an already committed batch without evaluating it, but a stateful query must still run it.
            cached_df.count()
            writer.mode("append").options(
                txnAppId=batch_id.writer, txnVersion=batch_id.number
            ).save(self.path)

    def empty_partitions(self, spark: SparkSession, dates: Iterable[date]) -> None:
        (column,) = self.partition_by
        for day in dates:
            with self._writer(self._no_rows(spark)) as writer:
                writer.mode("overwrite").option(
                    "replaceWhere", f"{column} = DATE '{day}'"
                ).save(self.path)

    def _layout_options(self) -> dict[str, str]:
        return {}


def open_table(
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    format: str = "parquet",
) -> Table:
    """Return a handle to the table at `path`, which need not exist yet."""
    table_class = DeltaTable if format == "delta" else Table
    return table_class(path.rstrip("/"), schema, tuple(partition_by), format)


def _task_size_conf(df: DataFrame) -> dict[str, str]:
    """Size AQE partitions so large writes produce large files and modest single-date batches still parallelize."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    )
    task_bytes = min(
        max(estimated_bytes // _FEW_TASKS, _LEAST_TASK_BYTES), _MOST_TASK_BYTES
    )
    return {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes)}


def _rate_limit_options(max_files: int | None) -> dict[str, int]:
    return {} if max_files is None else {"maxFilesPerTrigger": max_files}
