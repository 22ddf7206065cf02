"""Message topics backed by Kafka or by a directory of files."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    timestamp_millis,
    unix_millis,
    zeroifnull,
)
from pyspark.sql.types import StructType

from sluicebox.functions import payload
from sluicebox.model import DEFAULT_TOPIC, EVENT_SCHEMA, MESSAGE_SCHEMA
from sluicebox.operators.joins import broadcast_if_small
from sluicebox.session import materialize
from sluicebox.sources.table import Table

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

# Kafka's `timestampType` for a producer-assigned timestamp.
_CREATE_TIME = 0


class Topic(Protocol):
    """Interface for producing and consuming messages."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages from the earliest offset, with the columns of `MESSAGE_SCHEMA`."""

    def send(self, df: DataFrame) -> None:
        """Send each row's binary `value` column as a message without a key."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector."""

    servers: str
    name: str = DEFAULT_TOPIC
    max_messages: int | None = None

    def read_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        if self.max_messages is not None:
            options["maxOffsetsPerTrigger"] = str(self.max_messages)
        return options

    def stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.format("kafka").options(**self.read_options()).load()

    def send(self, df: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        df.select("value").write.format("kafka").options(**options).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for archiving, replay and running without a broker."""

    path: str
    name: str = DEFAULT_TOPIC
    max_files: int | None = None

    @property
    def table(self) -> Table:
        return Table(self.path, MESSAGE_SCHEMA)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.table.stream(spark, self.max_files)

    def send(self, df: DataFrame) -> None:
        """Append messages using one topic partition per task, so contiguous offsets need no shuffle."""
        messages = df.select(
            lit(None).cast("binary").alias("key"),
            "value",
            lit(self.name).alias("topic"),
            spark_partition_id().alias("partition"),
            monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("offset"),
            timestamp_millis(unix_millis(current_timestamp())).alias("timestamp"),
            lit(_CREATE_TIME).alias("timestampType"),
        )
        if self.table.exists(df.sparkSession):
            messages = self._after_stored_offsets(messages)
        self.table.append(messages)

    def _after_stored_offsets(self, messages: DataFrame) -> DataFrame:
        existing_df = self.table.read(messages.sparkSession).filter(
            col("topic") == self.name
        )
        end_offsets_df = existing_df.groupBy("partition").agg(
            (F.max("offset") + 1).alias("end_offset")
        )
        joined_df = messages.join(
            broadcast_if_small(materialize(end_offsets_df)), "partition", "left"
        )
        return joined_df.withColumn("offset", col("offset") + zeroifnull("end_offset"))


def publish(events: DataFrame, topic: Topic, schema: StructType = EVENT_SCHEMA) -> None:
    """Send every row of `events` to `topic` as one keyless JSON message."""
    topic.send(events.select(payload.encode(schema).alias("value")))
