"""Replay stored rows as a file stream, to test a streaming job against recorded traffic.

The rows are first written in parallel to one staging directory per batch. Releasing a batch renames its
directory into the feed, so a stream sees all of the batch's files at once. Like Spark's own checkpoints, this
requires a file system with atomic renames.
"""

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from sluicebox.sources.files import Location
from sluicebox.sources.table import Table

_RECORDED_BATCH_COLUMN = "recorded_batch"

# Small row groups let many tasks read a batch even if one task wrote it.
_ROW_GROUP_BYTES = 4 << 20


class Recording:
    """Rows split into numbered batches that can be read individually or released into a feed."""

    def __init__(self, rows: DataFrame, base_dir: str, batch_number: Column):
        self.spark = rows.sparkSession
        self.feed = Table(f"{base_dir}/feed", rows.schema)
        self.feed.create(self.spark)
        self._waiting = Location(self.spark, f"{base_dir}/waiting")
        writer = rows.withColumn(_RECORDED_BATCH_COLUMN, batch_number).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.partitionBy(_RECORDED_BATCH_COLUMN).parquet(self._waiting.path)
        self.batch_numbers = sorted(
            int(name.partition("=")[2]) for name in self._waiting.names()
        )

    @classmethod
    def in_order(
        cls,
        rows: DataFrame,
        base_dir: str,
        order: Sequence[str],
        batches: int,
        files_per_batch: int,
    ) -> "Recording":
        """Range-partition rows by `order` into batches of roughly equal size.

        A file stream reads the oldest files first, so modification times are set in the same order. A rate
        limit then splits the feed into smaller micro-batches without reordering it.
        """
        partitioned_df = rows.repartitionByRange(batches * files_per_batch, *order)
        recording = cls(
            partitioned_df, base_dir, floor(spark_partition_id() / files_per_batch)
        )
        batch_dirs = [
            recording._folder(batch_number) for batch_number in recording.batch_numbers
        ]
        files = [
            batch_dir / name for batch_dir in batch_dirs for name in batch_dir.names()
        ]
        for mtime_seconds, file in enumerate(
            files, start=int(time.time()) - len(files)
        ):
            file.set_modified(mtime_seconds * 1000)
        return recording

    def read(self, batch_number: int) -> DataFrame:
        """Read a staged batch that has not been released yet."""
        return Table(self._folder(batch_number).path, self.feed.schema).read(self.spark)

    def release(self, batch_number: int) -> None:
        """Move a staged batch into the feed."""
        self._folder(batch_number).move_to(
            Location(self.spark, f"{self.feed.path}/batch-{batch_number}")
        )

    def _folder(self, batch_number: int) -> Location:
        return self._waiting / f"{_RECORDED_BATCH_COLUMN}={batch_number}"
