"""Streaming jobs that update per-customer tables incrementally, reading each sale only once.

Each micro-batch re-aggregates only the customers it contains. Recency is relative to the latest
sale date in the whole stream, so the other rows also change and the table is rewritten once per
batch. That date is stored as the table's label, since the latest sale may be a guest purchase.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.codebook import Codebook
from tillstar.operators.versions import upsert
from tillstar.plans.activity import (
    active_periods,
    purchase_gaps,
    purchase_spans,
    with_gap_days,
)
from tillstar.plans.enrichment import with_booked_amounts
from tillstar.plans.features import (
    CHURN_DAYS,
    PURCHASE_ATTRIBUTES,
    build_feature_table,
    primary_region,
    purchase_aggregates,
    snapshot_date,
)
from tillstar.sources.schemas import SALE_DATE
from tillstar.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

LIVE_CUSTOMER_FEATURES = "live_customer_features"
LIVE_CHURN_ALERTS = "live_churn_alerts"
LIVE_SHORT_ABSENCES = "live_short_absences"

_ABSENCE_COLUMNS = ("customer_id", "last_purchase_date", "comeback_date", "gap_days")


def stream_customer_features(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the customer feature table, using the same aggregates as the batch job."""
    job = StreamJob(spark, source, target, LIVE_CUSTOMER_FEATURES, pace)
    sales = with_booked_amounts(job.sales("region", *PURCHASE_ATTRIBUTES))
    # Values cannot be dictionary-encoded up front, since any batch may contain an unknown store.
    aggregates = purchase_aggregates(
        lambda column: F.size(F.collect_set(column)).cast("long")
    )
    # Guests stay in the state as one group, since their sales count towards the snapshot date.
    purchases = sales.groupBy("customer_id").agg(
        *aggregates, primary_region(Codebook())
    )

    def upsert_batch(updates: DataFrame, _batch_id: int) -> None:
        as_of_date = _snapshot_after(job, updates)
        customers = updates.dropna(subset="customer_id")
        customers = job.star.describe_totals(customers, "customer_id", "loyalty_tier")
        features = build_feature_table(customers, as_of_date)
        if job.warehouse.has(job.table):
            existing_features = build_feature_table(
                job.warehouse.read(job.table), as_of_date
            )
            features = upsert(existing_features, features, "customer_id")
        job.warehouse.write(job.table, features, as_of_date and str(as_of_date))

    return job.each_batch(purchases, upsert_batch, "update", job.large_state())


def stream_churn_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one alert per purchase gap of over 60 days, closed by the customer's next purchase.

    A late-arriving sale within a gap shortens, splits or retracts its alert. A second table holds
    the gaps that raise no alert: a customer's open gap, and the one before their first purchase.
    The two tables are the job's entire state, and merging a purchase into them is idempotent.
    """
    job = StreamJob(spark, source, target, LIVE_CHURN_ALERTS, pace)
    columns_by_table = dict.fromkeys(
        (LIVE_CHURN_ALERTS, LIVE_SHORT_ABSENCES), _ABSENCE_COLUMNS
    )
    target_table_col = F.when(F.col("gap_days") > CHURN_DAYS, job.table).otherwise(
        LIVE_SHORT_ABSENCES
    )

    def merge_batch(spans: DataFrame, _batch_id: int) -> None:
        as_of_date = _snapshot_after(job, spans)
        spans = spans.dropna(subset="customer_id")
        if job.warehouse.has(job.table):
            existing_gaps = DataFrame.union(
                *map(job.warehouse.read, columns_by_table)
            ).drop("gap_days")
            existing_periods = active_periods(
                existing_gaps.join(spans, "customer_id", "semi")
            )
            updated_gaps = purchase_gaps(
                existing_periods.unionByName(spans.drop("period"))
            )
            gaps = existing_gaps.join(spans, "customer_id", "anti").unionByName(
                updated_gaps
            )
        else:
            gaps = purchase_gaps(spans)
        gaps = with_gap_days(gaps, as_of_date)
        job.warehouse.write_parts(
            gaps, target_table_col, columns_by_table, as_of_date and str(as_of_date)
        )

    purchases = job.sales().select("customer_id", SALE_DATE)
    return job.each_batch(purchases, merge_batch, condense=purchase_spans)


def _snapshot_after(job: StreamJob, purchases: DataFrame) -> date | None:
    previous_date = job.warehouse.label(job.table)
    dates = [
        previous_date and date.fromisoformat(previous_date),
        snapshot_date(purchases, "last_purchase_date"),
    ]
    return max(filter(None, dates), default=None)
