"""Scratch storage for intermediate results that must survive executor loss.

Results are written as Parquet tables in the shared directory set by ``spark.checkpoint.dir``. Unlike
a cache, these tables outlive their executors, support column pruning, and have a known size for the
broadcast check. Only directories created by this module are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import compression
from tillstar.sources.files import Location


class TemporaryFolder:
    """A uniquely named directory that the current run creates and can safely delete."""

    def __init__(self, parent: Location, purpose: str):
        self.location = parent / f"{purpose}-{uuid.uuid4().hex}"
        self.location.make_folder()

    def remove(self) -> None:
        """Delete the directory immediately."""
        self.location.file_system.delete(self.location.hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits."""
        self.location.file_system.deleteOnExit(self.location.hadoop_path)


def shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to the system temp directory.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return Location(spark, path)
    if sc.master.startswith("local"):
        return Location(spark, f"file://{tempfile.gettempdir()}")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create an empty shared directory that is deleted when the application exits."""
    folder = TemporaryFolder(shared_folder(spark), f"tillstar-{purpose}")
    folder.remove_on_exit()
    return folder.location


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back; valid until the application exits."""
    return _copy(rows, scratch_folder(rows.sparkSession, purpose))


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``materialize``, this exposes the final AQE plan on ``rows``."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_folder(rows.sparkSession, "checkpoints").path)
    return rows.checkpoint()


@contextmanager
def temporary_copy(
    spark: SparkSession, rows: DataFrame, purpose: str
) -> Iterator[DataFrame]:
    """Materialize ``rows`` for one ``with`` block, so long-running streams do not leak files."""
    folder = TemporaryFolder(shared_folder(spark), f"tillstar-{purpose}")
    try:
        yield _copy(rows, folder.location)
    finally:
        folder.remove()


def _copy(rows: DataFrame, folder: Location) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path, **compression(rows.sparkSession))
    return folder.spark.read.schema(rows.schema).parquet(path)
