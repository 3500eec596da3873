"""Streaming jobs that maintain transaction-level sales tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs.load import get_or_load_sales
from tillstar.jobs.refresh import (
    SALE_PRECEDENCE,
    upsert_date_partitions,
    find_replaced_sales,
    get_affected_dates,
)
from tillstar.operators.lookup import bloom_filter_predicate, key_range_predicate
from tillstar.operators.versions import latest_versions
from tillstar.plans.enrichment import enrich
from tillstar.sources.schemas import CUSTOMERS, SALES, SALES_FEED
from tillstar.sources.scratch import temporary_copy
from tillstar.sources.warehouse import gather_dates
from tillstar.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

LIVE_ENRICHED_SALES = "live_enriched_sales"


def stream_enrich_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich sales as they arrive and append them to a wide table partitioned by date.

    A Bloom filter prunes the customer scan to approximately the batch's customers, so the full
    table is never shuffled. Hot keys are detected per batch. A replayed batch overwrites its own
    files, so each sale appears exactly once.
    """
    job = StreamJob(spark, source, target, LIVE_ENRICHED_SALES, pace)
    customers = job.star.check().table(CUSTOMERS)

    def append_batch(sales: DataFrame, batch_id: int) -> None:
        filtered_customers = customers.filter(
            bloom_filter_predicate(sales, "customer_id")
        )
        with temporary_copy(spark, filtered_customers, "buyers") as batch_customers:
            enriched = enrich(
                job.star.with_table(CUSTOMERS, batch_customers),
                sales,
                arrange=gather_dates,
            )
            job.warehouse.append_by_date(job.table, enriched, batch_id)

    return job.each_batch(job.sales(), append_batch)


def stream_merge_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert a stream of new and corrected sales into the sales table, and return the table.

    A journal records only the transaction ID, change timestamp and delivery number of each applied
    version, so a late-arriving duplicate or stale version never overwrites a newer one.
    """
    job = StreamJob(spark, source, target, SALES, pace)
    feed = job.arrivals(SALES_FEED)
    get_or_load_sales(job.star, job.warehouse)
    journal = job.warehouse.checkpoint("applied_versions")
    key = "transaction_id"
    journal.make_folder()
    precedence = F.struct(*SALE_PRECEDENCE)
    journal_reader = spark.read.schema(
        feed.select(key, *SALE_PRECEDENCE).schema.add("batch", "long")
    )

    def upsert_batch(latest_sales: DataFrame, batch_id: int) -> None:
        applied = journal_reader.parquet(journal.path).filter(F.col("batch") < batch_id)
        applied = (
            applied.filter(key_range_predicate(latest_sales, key))
            .select(key, precedence)
            .toDF("id", "rank")
        )
        newer_sales = latest_sales.join(
            applied, (F.col(key) == F.col("id")) & (precedence <= F.col("rank")), "anti"
        )
        with temporary_copy(spark, newer_sales, "versions") as updates:
            affected_dates = get_affected_dates(
                updates, find_replaced_sales(job.warehouse.read(SALES), updates)
            )
            upsert_date_partitions(job.warehouse, SALES, updates, affected_dates)
            batch_dir = journal / f"batch={batch_id}"
            updates.select(key, *SALE_PRECEDENCE).write.mode("overwrite").parquet(
                batch_dir.path
            )

    deduplicate = partial(latest_versions, key=key, precedence=SALE_PRECEDENCE)
    return job.each_batch(feed, upsert_batch, condense=deduplicate)
