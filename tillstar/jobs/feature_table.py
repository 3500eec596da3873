"""Jobs that build and write the customer feature table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs.load import get_or_create_enriched_sales
from tillstar.plans.features import features_from_enriched, features_from_star
from tillstar.plans.labels import churn_per_tier, count_customers_by_label
from tillstar.reporting import report
from tillstar.session import run_concurrently
from tillstar.sources.schemas import (
    CUSTOMER_FEATURES,
    ENRICHED_SALES,
    validate_and_select,
)
from tillstar.sources.star import Source, Star, open_star
from tillstar.sources.warehouse import Warehouse

CHURN_PER_TIER = "churn_per_tier"


def store_features(
    enriched: DataFrame,
    warehouse: Warehouse,
    approximate: bool = False,
    origin: Star | None = None,
) -> DataFrame:
    """Overwrite the feature table, read it back, and report class balance and churn per tier.

    For ``origin``, see ``features_from_enriched``.
    """
    features = features_from_enriched(enriched, approximate=approximate, origin=origin)
    warehouse.write(CUSTOMER_FEATURES, features)
    stored_features = validate_and_select(
        CUSTOMER_FEATURES, warehouse.read(CUSTOMER_FEATURES)
    )

    def report_churn_per_tier() -> None:
        warehouse.write(CHURN_PER_TIER, churn_per_tier(stored_features))
        report("Churn per loyalty tier", warehouse.read(CHURN_PER_TIER))

    report_label_counts = partial(
        report, "Customers per churn label", count_customers_by_label(stored_features)
    )
    run_concurrently(warehouse.spark, [report_label_counts, report_churn_per_tier])
    return stored_features


def find_enriched_sales(star: Star, warehouse: Warehouse) -> DataFrame | None:
    """Return enriched sales from the warehouse, falling back to ``star``, or None if not found."""
    if warehouse.has(ENRICHED_SALES):
        return validate_and_select(ENRICHED_SALES, warehouse.read(ENRICHED_SALES))
    return star.table(ENRICHED_SALES) if star.has(ENRICHED_SALES) else None


def get_or_create_features(star: Star, warehouse: Warehouse) -> DataFrame:
    """Return the warehouse's feature table, creating it if it does not exist.

    In order of preference, a missing table is copied from ``star``, built from existing enriched
    sales, or built from the raw tables.
    """
    if not warehouse.has(CUSTOMER_FEATURES):
        if star.has(CUSTOMER_FEATURES):
            features = star.table(CUSTOMER_FEATURES)
        elif (enriched := find_enriched_sales(star, warehouse)) is not None:
            features = features_from_enriched(enriched)
        else:
            features = features_from_star(star)
        warehouse.write(CUSTOMER_FEATURES, features)
    return validate_and_select(CUSTOMER_FEATURES, warehouse.read(CUSTOMER_FEATURES))


def build_customer_features(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    approximate: bool = False,
) -> DataFrame:
    """Rebuild the customer feature table from the stored enriched sales and return it.

    The table holds spend, promotion use, diversity, recency and the 60-day churn label per buyer.
    Enriched sales come from the target, falling back to the source, and are built if not found.
    """
    star = open_star(spark, source)
    warehouse = Warehouse(spark, target)
    enriched = find_enriched_sales(star, warehouse)
    if enriched is None:
        enriched = get_or_create_enriched_sales(star, warehouse)
    return store_features(enriched, warehouse, approximate)
