"""Spark session setup, scoped settings and the shared scratch directory."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sluicebox.sources.files import Location

_SESSION_CONF = {
    # Only affects how timestamps are displayed; results are the same in any time zone.
    "spark.sql.session.timeZone": "UTC",
    # Let Spark delete the checkpoints written by `materialize` once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Compress cached blocks, since a micro-batch may contain an entire backlog.
    "spark.rdd.compress": "true",
    # A stream lists its source on every poll; avoid launching a Spark job to list a few directories.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Capturing each column's call site costs several JVM calls in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# By default, parallel listing launches one task per directory. This setting is scaled to the cluster size instead.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_TEMP_CACHE_CONF = {
    # Let adaptive query execution resize the partitions of cached results too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Dictionary encoding does not help with ids. Whole blocks are compressed instead; see `spark.rdd.compress`.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def build_session(
    app_name: str = "sluicebox", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for a long-running job. The master and resources are left to `spark-submit`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_SESSION_CONF, **(settings or {})})
        .getOrCreate()
    )
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, max(32, 4 * spark.sparkContext.defaultParallelism)
        )
    return spark


@contextmanager
def scoped_settings(
    spark: SparkSession,
    required: Mapping[str, str] | None = None,
    preferred: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Apply SQL settings within a `with` block. `preferred` settings do not override values set by the user."""
    required = required or {}
    original_values: dict[str, str | None] = {}
    try:
        for key, value in {**(preferred or {}), **required}.items():
            current_value = spark.conf.get(key, None)
            # A value already in effect may have been set by another thread, which is responsible for restoring it.
            if current_value is None or (key in required and current_value != value):
                original_values[key] = current_value
                spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a copy of `rows` within a `with` block. Lineage is preserved, so executor failure causes no data loss."""
    # The extra column gives the copy a distinct logical plan. This leaves any caller's cache of `rows` intact, and
    # drops the sort order of a stateful micro-batch, which can make Spark's cache lookup fail.
    cached_df = rows.withColumn("_cached", lit(True))
    with scoped_settings(rows.sparkSession, preferred=_TEMP_CACHE_CONF):
        cached_df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield cached_df.drop("_cached")
    finally:
        cached_df.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared checkpoint directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_reset_stats(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. Use in loops, where a checkpoint's inherited size estimate would compound."""
    path = f"{create_scratch_dir(rows.sparkSession, 'pass')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="sluicebox-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application exits."""
    scratch_dir = Location(
        spark, f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    return scratch_dir.path
