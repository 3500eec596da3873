"""Staging tables for an operator's intermediate results.

Tables are written as Parquet under ``spark.checkpoint.dir``, so losing an executor recomputes at
most one step. A step's shuffle files are cleaned up as soon as its table is written, keeping peak
disk usage close to that of the largest step. Small batches and row groups keep memory usage low.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.lookup import fits_broadcast
from tillstar.session import scoped_settings
from tillstar.sources.scratch import materialize, temporary_copy

Stage = Callable[[DataFrame, str], DataFrame]

_MAX_BROADCAST_BYTES = 8 << 20
_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "parquet.block.size": str(16 << 20),
}


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a table that an operator's result depends on, kept until the application ends."""
    with scoped_settings(df.sparkSession, _WRITE_CONF):
        return materialize(df, label)


def broadcast_if_small(
    df: DataFrame, upper_bound_df: DataFrame | None = None
) -> DataFrame:
    """Broadcast a staged numeric table if it is at most 8 MB.

    If given, ``upper_bound_df`` is measured instead and must be at least as large as ``df``.
    """
    is_small = fits_broadcast(
        df if upper_bound_df is None else upper_bound_df, _MAX_BROADCAST_BYTES
    )
    return F.broadcast(df) if is_small else df


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force a sort-merge join with this DataFrame, regardless of either side's estimated size.

    Spark estimates a staged table's size from its compressed files and ignores rows added by
    ``explode``, so a broadcast estimated at a few megabytes could take hundreds on the driver.
    """
    return df.hint("merge")


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits."""
    with ExitStack() as stack:

        def stage(df: DataFrame, label: str) -> DataFrame:
            with scoped_settings(spark, _WRITE_CONF):
                return stack.enter_context(temporary_copy(spark, df, label))

        yield stage
