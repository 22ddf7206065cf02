"""Materialize intermediate results as tables in the shared checkpoint directory, so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from sluicebox.session import scoped_settings, create_scratch_dir
from sluicebox.sources.files import Location

Materializer = Callable[[DataFrame], DataFrame]

# Once a result is materialized, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def keep(df: DataFrame) -> DataFrame:
    """Materialize `df` as a table that is retained until the application ends."""
    return _write_and_reread(
        df, f"{create_scratch_dir(df.sparkSession, 'corpus')}/rows"
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames like `keep`, and delete its tables on exit."""
    scratch_dir = create_scratch_dir(spark, "corpus")
    table_ids = count()
    try:
        yield lambda df: _write_and_reread(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        Location(spark, scratch_dir).remove_temporary_folder()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which each query's shuffle files are deleted as soon as it completes."""
    return scoped_settings(spark, preferred=_SHUFFLE_CLEANUP_CONF)


def _write_and_reread(df: DataFrame, path: str) -> DataFrame:
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
