"""Shared streaming job infrastructure: triggers, checkpoints and micro-batch writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import Settings, unset_defaults, scoped_settings
from tillstar.sources.delivery import DeliveryReader
from tillstar.sources.schemas import SALES
from tillstar.sources.scratch import temporary_copy
from tillstar.sources.star import Star, Transform, unchanged
from tillstar.sources.warehouse import Warehouse

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream. They never affect results.

    By default the stream processes all available files in batches sized to the cluster and then
    stops, which suits scheduled runs. With an ``interval`` such as ``"5 minutes"`` it runs until
    stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


class StreamJob:
    """A streaming job that reads a delivery directory and writes to one warehouse table."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None,
        table: str,
        pace: Pace,
    ):
        self.spark = spark
        self.table = table
        self.pace = pace
        self.delivery = DeliveryReader(spark, source)
        self.star = Star(self.delivery.read)
        self.warehouse = Warehouse(spark, target)

    def arrivals(self, table: str) -> DataFrame:
        """Read a source table as a stream with its declared schema."""
        return self.delivery.stream(table, self.pace.files_per_batch)

    def sales(self, *attributes: str) -> DataFrame:
        """Return the sales stream enriched with attributes from the static dimensions."""
        return self.star.describe(self.arrivals(SALES), *attributes)

    def large_state(self) -> Settings:
        """Return RocksDB settings that keep per-customer state on disk instead of on the heap."""
        return unset_defaults(self.spark, _ROCKSDB_STATE_SETTINGS)

    def keep_current(self, aggregation: DataFrame, finalize: Transform) -> DataFrame:
        """After each batch, ``finalize`` a small streaming aggregation and overwrite the table.

        Spark's state counts each sale exactly once, and the table is derived only from that state,
        so replaying a batch after a restart is idempotent.
        """

        def overwrite_table(totals: DataFrame, _batch_id: int) -> None:
            self.warehouse.write(self.table, finalize(totals))

        return self.each_batch(aggregation, overwrite_table, "complete")

    def each_batch(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
        settings: Settings | None = None,
        condense: Transform = unchanged,
    ) -> DataFrame:
        """Start or resume the query, await termination and return the target table.

        ``write_batch`` receives each micro-batch after ``condense``, along with its batch ID, and
        must be idempotent. The batch is first materialized to scratch storage. This evaluates it
        once, and gives ``write_batch`` size statistics and adaptive query execution, which
        stateful streams lack.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_copy(
                self.spark, condense(batch_df), "batch"
            ) as materialized_df:
                write_batch(materialized_df, batch_id)

        writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        if self.pace.interval:
            writer = writer.trigger(processingTime=self.pace.interval)
        else:
            writer = writer.trigger(availableNow=True)
        with scoped_settings(self.spark, settings or {}):
            query = writer.start(
                checkpointLocation=self.warehouse.checkpoint(self.table).path
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.warehouse.read(self.table)
