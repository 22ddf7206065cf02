"""Start, await and stop streaming jobs."""

import signal
import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sluicebox.functions.clock import to_interval_string
from sluicebox.session import scoped_settings
from sluicebox.sources.files import Location
from sluicebox.sources.recording import Recording
from sluicebox.sources.table import AQE_CONF, BatchId, Table

BatchWriter = Callable[[DataFrame, BatchId], None]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Jobs started from different threads on the same session must not see each other's settings.
_QUERY_START_LOCK = threading.Lock()

# By default Spark drops late rows using the previous batch's watermark, so lateness would depend on
# whether a no-data micro-batch happened to run in between. Use the current batch's watermark instead.
_EAGER_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

# Keep state off-heap with changelog checkpointing, and merge session windows before the shuffle.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# The local file system keeps its own checksums, and the default manager spawns processes for each rename.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming job.

    checkpoint: the job's dedicated checkpoint directory on shared storage; reusing it resumes the job.
    poll: the trigger interval; None processes the available input and then stops.
    state_partitions: the number of state store partitions, fixed at the first start; defaults to the
        session's number of shuffle partitions.
    idle_batches: whether to run no-data micro-batches, which close windows as soon as the watermark advances.
    """

    checkpoint: str
    poll: timedelta | None = None
    state_partitions: int | None = None
    idle_batches: bool = True

    def below(self, name: str) -> "Run":
        """Return a copy for one of several jobs, using the subdirectory `name` of this checkpoint."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def next_batch(self, spark: SparkSession) -> int:
        """Return the micro-batch number at which the job would start or resume."""
        commit_files = Location(spark, f"{self.checkpoint}/commits").names()
        return max(
            (int(name) + 1 for name in commit_files if name.isdigit()), default=0
        )


Job = Callable[[DataFrame, Run], StreamingQuery]


def start_foreach_batch(
    stream: DataFrame,
    batch_writer: BatchWriter,
    run: Run,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to `batch_writer`, which must consume the whole batch and be idempotent."""
    spark = stream.sparkSession
    # A stateful query disables AQE and pins the shuffle partition count; the writer needs neither restriction.
    with _QUERY_START_LOCK:
        batch_settings = {
            **AQE_CONF,
            _SHUFFLE_PARTITIONS_KEY: spark.conf.get(_SHUFFLE_PARTITIONS_KEY),
        }

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query id is tied to the checkpoint, so a new checkpoint's batches are never mistaken for retries.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scoped_settings(batch_df.sparkSession, batch_settings):
            batch_writer(batch_df, BatchId(query_id, batch_number))

    trigger = (
        {"availableNow": True}
        if run.poll is None
        else {"processingTime": to_interval_string(run.poll)}
    )
    stream_writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    # A query copies the session's settings when it starts, so they can be restored after this call.
    required_settings = {**_required_settings(run), **(settings or {})}
    with _QUERY_START_LOCK, scoped_settings(
        spark, required_settings, _preferred_settings(spark, run)
    ):
        return (
            stream_writer.queryName(run.checkpoint)
            .option("checkpointLocation", run.checkpoint)
            .start()
        )


def start_append(
    stream: DataFrame, table: Table, run: Run, output_mode: str = "append"
) -> StreamingQuery:
    """Append each micro-batch to a table exactly once, creating the table if it is missing.

    Spark's built-in file sink is avoided because it ties a table to one checkpoint and skips a retried
    batch without executing it, which loses that batch's watermark update.
    """
    table.create(stream.sparkSession)
    return start_foreach_batch(
        stream.select(table.schema.names), table.append_once, run, output_mode
    )


def await_completion(query: StreamingQuery) -> None:
    """Block until a job without a poll interval has processed its input, raising if it fails."""
    with running(query):
        query.awaitTermination()


@contextmanager
def running(*queries: StreamingQuery) -> Iterator[None]:
    """Stop all queries when the block exits, even on an exception."""
    with ExitStack() as stack:
        for query in queries:
            stack.callback(query.stop)
        yield


def raise_if_failed(queries: Sequence[StreamingQuery]) -> None:
    """Raise the exception of the first failed query, if any."""
    for query in queries:
        if (error := query.exception()) is not None:
            error.add_note(f"The job that failed has the checkpoint {query.name}")
            raise error


def supervise(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, stopping them all as soon as one fails.

    SIGINT or SIGTERM also stops the queries and then raises `KeyboardInterrupt`. An interrupted batch
    is retried on restart.
    """
    with _capture_stop_signals() as received_signals, running(*queries):
        while any(query.isActive for query in queries) and not received_signals:
            raise_if_failed(queries)
            time.sleep(0.05)
        if received_signals:
            raise KeyboardInterrupt
        raise_if_failed(queries)


def replay(recording: Recording, job: Job, run: Run) -> None:
    """Replay a recording through a job, one recorded batch per micro-batch.

    The job is restarted from its checkpoint before the last batch, so a replay also exercises checkpoint
    recovery. No-data micro-batches are disabled until then, as more input is known to be coming.
    """
    initial_batches = recording.batch_numbers[:-1]
    final_batch = recording.batch_numbers[-1:]
    stream = recording.feed.stream(recording.spark)
    if initial_batches:
        query = job(stream, replace(run, poll=timedelta(0), idle_batches=False))
        with running(query):
            for batch_number in initial_batches:
                recording.release(batch_number)
                query.processAllAvailable()
    for batch_number in final_batch:
        recording.release(batch_number)
    await_completion(job(stream, replace(run, poll=None)))


def _required_settings(run: Run) -> dict[str, str]:
    partition_settings = (
        {}
        if run.state_partitions is None
        else {_SHUFFLE_PARTITIONS_KEY: str(run.state_partitions)}
    )
    return {
        **_EAGER_WATERMARK_CONF,
        **partition_settings,
        "spark.sql.streaming.noDataMicroBatches.enabled": str(run.idle_batches),
    }


def _preferred_settings(spark: SparkSession, run: Run) -> dict[str, str]:
    return {
        **_ROCKSDB_STATE_CONF,
        **(
            _LOCAL_CHECKPOINT_CONF if Location(spark, run.checkpoint).is_local() else {}
        ),
    }


@contextmanager
def _capture_stop_signals() -> Iterator[list[int]]:
    """Record SIGINT and SIGTERM instead of raising, which could interrupt an in-flight JVM call."""
    received_signals: list[int] = []
    on_main_thread = threading.current_thread() is threading.main_thread()
    stop_signals = (signal.SIGINT, signal.SIGTERM) if on_main_thread else ()
    previous_handlers = {
        sig: signal.signal(sig, lambda signum, _frame: received_signals.append(signum))
        for sig in stop_signals
    }
    try:
        yield received_signals
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)
