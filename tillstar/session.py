"""Helpers for creating a Spark session and temporarily overriding its configuration."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
Settings = Mapping[str, str]

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_MIN_LISTING_TASKS = 16


def start_session(
    name: str = "tillstar", master: str | None = None, settings: Settings | None = None
) -> SparkSession:
    """Return a session with the library's defaults; ``spark-submit`` usually sets the master.

    Results do not depend on these defaults, so the library also works with an existing session.
    """
    builder = SparkSession.builder.appName(name).config(map=_STARTUP_SETTINGS)
    builder = builder.config(map=dict(settings or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()

    # Cap partition discovery parallelism; Spark would otherwise run one task per date partition.
    num_tasks = max(_MIN_LISTING_TASKS, spark.sparkContext.defaultParallelism)
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)
    }
    for key, value in unset_defaults(spark, listing_settings).items():
        spark.conf.set(key, value)
    return spark


def unset_defaults(spark: SparkSession, defaults: Settings) -> Settings:
    """Return the entries of ``defaults`` that are not explicitly configured in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def compression(spark: SparkSession, file_format: str = "parquet") -> Settings:
    """Return writer options for the session's configured codec, defaulting to Zstandard."""
    codec_key = f"spark.sql.{file_format}.compression.codec"
    return {"compression": spark.conf.get(codec_key, None) or "zstd"}


@contextmanager
def scoped_settings(spark: SparkSession, settings: Settings) -> Iterator[None]:
    """Apply SQL settings to the actions inside the block, then restore the previous values.

    Spark reads most settings when a query runs, so a DataFrame that is only defined inside the
    block is not affected.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the initial AQE count if set."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def get_target_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so small jobs can use cores left idle by large ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
