"""Jobs that incrementally merge change feeds of new, late-arriving and corrected rows.

Feeds are deduplicated to the latest version per key, by change time and then delivery order. Each
version is upserted as a full row; nothing is deleted. The last applied feed and the rows it
replaced are recorded per table, so a rerun, even after an interruption, returns the same result as
a single uninterrupted run. Tables missing from the target are first loaded from the source.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs.feature_table import get_or_create_features
from tillstar.jobs.load import get_or_create_enriched_sales, get_or_load_sales
from tillstar.operators.frames import checksum, union_all
from tillstar.operators.lookup import (
    bloom_filter_predicate,
    lookup,
    key_range_predicate,
    anti_join,
    split_for_join,
)
from tillstar.operators.versions import KEPT, latest_versions, upsert, with_merge_action
from tillstar.plans.enrichment import enrich, amounts_to_cents
from tillstar.plans.features import (
    FEATURE_INPUTS,
    build_feature_table,
    features_from_enriched,
)
from tillstar.plans.segments import booked_total
from tillstar.reporting import log
from tillstar.sources.schemas import (
    CUSTOMER_FEATURES,
    CUSTOMER_FEED,
    CUSTOMERS,
    ENRICHED_SALES,
    SALE_DATE,
    SALES,
    SALES_FEED,
)
from tillstar.sources.scratch import materialize
from tillstar.sources.star import Source, Star, open_star
from tillstar.sources.warehouse import Warehouse

# Customers whose enriched sales have changed since their features were computed.
STALE_CUSTOMERS = "stale_customers"
SALE_PRECEDENCE = ("changed_ts", "delivery_id")


def get_latest_sales(star: Star) -> DataFrame:
    """Deduplicate the sales feed to the latest version of each sale and materialize it."""
    latest = latest_versions(star.table(SALES_FEED), "transaction_id", SALE_PRECEDENCE)
    return materialize(latest.drop(*SALE_PRECEDENCE), "versions")


def get_latest_customers(star: Star) -> DataFrame:
    """Deduplicate the customer feed to the latest version of each customer and materialize it."""
    precedence = ("changed_ts", "change_id")
    latest = latest_versions(star.table(CUSTOMER_FEED), "customer_id", precedence)
    return materialize(latest.drop(*precedence), "versions")


def find_replaced_sales(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the transaction ID, customer ID and date of existing sales matched by ``updates``.

    An update does not identify the date partition of the existing row. However, IDs increase with
    arrival and feeds mostly affect recent sales, so filtering on ID ranges skips most row groups.
    """
    return (
        existing.filter(key_range_predicate(updates, "transaction_id"))
        .join(updates, "transaction_id", "left_semi")
        .select("transaction_id", "customer_id", SALE_DATE)
    )


def get_affected_dates(updates: DataFrame, replaced: DataFrame) -> list[date]:
    """Return the sorted, distinct sale dates of the updates and the rows they replace."""
    affected_dates = (
        updates.select(SALE_DATE).union(replaced.select(SALE_DATE)).distinct()
    )
    return sorted(day for (day,) in affected_dates.collect())


def upsert_date_partitions(
    warehouse: Warehouse,
    table: str,
    updates: DataFrame,
    dates: list[date],
    feed_checksum: str | None = None,
) -> None:
    """Upsert sales by rewriting only the affected date partitions.

    The other sales in those partitions are copied without a shuffle.
    """
    log.info("Rewriting %d dates of %s", len(dates), table)
    existing = warehouse.read(table).filter(F.col(SALE_DATE).isin(dates))
    candidates, unmatched = split_for_join(existing, updates, "transaction_id")
    warehouse.replace_dates(
        table,
        upsert(candidates, updates, "transaction_id"),
        dates,
        feed_checksum,
        unmatched,
    )


class FeedMerge:
    """Merge state for one table: a feed's latest ``versions`` and the rows they ``replaced``.

    Replaced rows are saved before the table is updated because they cannot be identified afterwards.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        versions: DataFrame,
        find_replaced: Callable[[], DataFrame],
    ):
        replaced_table = f"{table}_replaced"
        self.versions = versions
        self.feed = checksum(versions)
        self.is_applied = (
            warehouse.label(table) == warehouse.label(replaced_table) == self.feed
        )
        if not self.is_applied:
            warehouse.write(replaced_table, find_replaced(), self.feed)
        self.replaced = warehouse.read(replaced_table)


def merge_into_sales(
    star: Star, warehouse: Warehouse, latest_sales: DataFrame | None = None
) -> tuple[FeedMerge, list[date]]:
    """Merge the sales feed into the sales table; return the merge state and affected dates.

    Pass ``latest_sales`` to reuse an already deduplicated feed.
    """
    existing = get_or_load_sales(star, warehouse)
    updates = get_latest_sales(star) if latest_sales is None else latest_sales
    merge = FeedMerge(
        warehouse, SALES, updates, lambda: find_replaced_sales(existing, updates)
    )
    dates = get_affected_dates(updates, merge.replaced)
    if not merge.is_applied:
        upsert_date_partitions(warehouse, SALES, updates, dates, merge.feed)
    return merge, dates


def merge_into_enriched(
    star: Star, warehouse: Warehouse, latest_sales: DataFrame | None = None
) -> list[date]:
    """Merge the sales feed into the enriched sales table and return the affected dates.

    Affected customers are marked stale first. Once a sale is reassigned to another customer, there
    is no other record that the previous customer's features are out of date.
    """
    existing = get_or_create_enriched_sales(star, warehouse)
    latest_sales = get_latest_sales(star) if latest_sales is None else latest_sales
    updates = materialize(enrich(star, latest_sales), "enriched-versions")
    merge = FeedMerge(
        warehouse,
        ENRICHED_SALES,
        updates,
        lambda: find_replaced_sales(existing, updates),
    )
    dates = get_affected_dates(updates, merge.replaced)
    if not merge.is_applied:
        stale_ids = (
            updates.select("customer_id")
            .union(merge.replaced.select("customer_id"))
            .dropna()
        )
        if warehouse.has(STALE_CUSTOMERS):
            stale_ids = stale_ids.union(warehouse.read(STALE_CUSTOMERS))
        warehouse.write(STALE_CUSTOMERS, stale_ids.distinct())
        upsert_date_partitions(warehouse, ENRICHED_SALES, updates, dates, merge.feed)
    return dates


def merge_into_customers(star: Star, warehouse: Warehouse) -> FeedMerge:
    """Merge the customer feed into the customer dimension."""
    updates = get_latest_customers(star)
    if not warehouse.has(CUSTOMERS):
        warehouse.write(CUSTOMERS, star.table(CUSTOMERS))
    existing = warehouse.read(CUSTOMERS)
    matched_ids = existing.select("customer_id").join(
        updates, "customer_id", "left_semi"
    )
    merge = FeedMerge(warehouse, CUSTOMERS, updates, lambda: matched_ids)
    if not merge.is_applied:
        warehouse.write(CUSTOMERS, upsert(existing, updates, "customer_id"), merge.feed)
    return merge


def recompute_stale_features(warehouse: Warehouse) -> None:
    """Recompute stale customers from their full history and advance the snapshot date for the rest.

    Distinct counts and purchase dates cannot be corrected by subtracting a replaced sale. The
    history is scanned once with a Bloom filter on the stale customer IDs. False positives are
    dropped after aggregation to avoid joining individual sales. Stale customers with no remaining
    sales are removed from the feature table.
    """
    snapshot_date = max(warehouse.dates(ENRICHED_SALES), default=None)
    enriched = warehouse.read(ENRICHED_SALES)
    stale_ids = warehouse.read(STALE_CUSTOMERS)
    sales = enriched.select(*FEATURE_INPUTS).filter(
        bloom_filter_predicate(stale_ids, "customer_id")
    )
    recomputed = features_from_enriched(
        materialize(sales, "stale-sales"), snapshot_date
    )
    recomputed = recomputed.join(stale_ids, "customer_id")

    unaffected = anti_join(warehouse.read(CUSTOMER_FEATURES), stale_ids, "customer_id")
    warehouse.write(
        CUSTOMER_FEATURES,
        build_feature_table(unaffected, snapshot_date).unionByName(recomputed),
    )
    warehouse.write(STALE_CUSTOMERS, stale_ids.limit(0))


def propagate_tiers(warehouse: Warehouse, customers: DataFrame) -> None:
    """Propagate the given customers' loyalty tiers to all their enriched sales and feature rows.

    Only date partitions containing an outdated tier are rewritten, and the shuffle is limited to
    approximately the affected customers' sales.
    """
    tiers = customers.select("customer_id", F.struct("loyalty_tier").alias("new"))
    tier = F.when(F.col("new").isNull(), F.col("loyalty_tier")).otherwise(
        F.col("new.loyalty_tier")
    )

    enriched = warehouse.read(ENRICHED_SALES)
    sale_tiers = enriched.filter(bloom_filter_predicate(tiers, "customer_id")).groupBy(
        "customer_id", "loyalty_tier"
    )
    sale_tiers = sale_tiers.agg(F.collect_set(SALE_DATE).alias("dates"))
    outdated = sale_tiers.join(tiers, "customer_id").filter(
        ~tier.eqNullSafe(F.col("loyalty_tier"))
    )
    outdated = materialize(
        outdated.select("customer_id", "new", "dates"), "outdated-tiers"
    )
    if dates := [
        day for (day,) in outdated.select(F.explode("dates")).distinct().collect()
    ]:
        changes = materialize(outdated.drop("dates").distinct(), "tier-changes")
        sales = enriched.filter(F.col(SALE_DATE).isin(dates))
        sales, unmatched = split_for_join(sales, changes, "customer_id")
        sales = lookup(sales, changes, "customer_id", "transaction_id")
        sales = sales.withColumn("loyalty_tier", tier)
        # Preserve the checksum, since the last sales feed is still applied after this rewrite.
        feed_checksum = warehouse.label(ENRICHED_SALES)
        warehouse.replace_dates(ENRICHED_SALES, sales, dates, feed_checksum, unmatched)

    features, unmatched = split_for_join(
        warehouse.read(CUSTOMER_FEATURES), tiers, "customer_id"
    )
    features = features.join(tiers, "customer_id", "left").withColumn(
        "loyalty_tier", tier
    )
    warehouse.write(CUSTOMER_FEATURES, features.drop("new").unionByName(unmatched))


def with_buyer_tiers(sales: DataFrame, buyer_tiers: DataFrame) -> DataFrame:
    """Left-join enriched sales to ``buyer_tiers``, whose non-key columns are all loyalty tiers.

    Tiers are first compared per customer. If a customer has a single row whose tiers match all
    their sales, those sales reuse their own tier to avoid a shuffle.
    """
    key, tier = "customer_id", F.col("loyalty_tier")
    tier_columns = buyer_tiers.drop(key).columns
    sale_tiers = (
        sales.select(key, tier)
        .dropna(subset=key)
        .distinct()
        .join(buyer_tiers, key, "left")
    )
    tiers_match = F.count("*") == 1
    for name in tier_columns:
        tiers_match &= F.every(F.col(name).eqNullSafe(tier))
    mismatches = (
        sale_tiers.groupBy(key)
        .agg(tiers_match.alias("agrees"))
        .filter(~F.col("agrees"))
        .select(key)
    )
    mismatches = materialize(
        mismatches.join(buyer_tiers, key, "left"), "differing-tiers"
    )

    candidates, passthrough = split_for_join(sales, mismatches, key)
    joined = lookup(
        candidates, mismatches.withColumn("differs", F.lit(True)), key, "transaction_id"
    )
    tiers = {
        name: F.when(F.col("differs"), F.col(name)).otherwise(tier)
        for name in tier_columns
    }
    tiers = {
        name: F.when(F.col(key).isNotNull(), value) for name, value in tiers.items()
    }
    return union_all([joined, passthrough]).withColumns(tiers).drop("differs")


def merge_late_sales(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the sales feed into the sales table, rewriting only the affected date partitions.

    Return the merged table with each sale's merge action: inserted, updated or kept.
    """
    warehouse = Warehouse(spark, target)
    merge, dates = merge_into_sales(open_star(spark, source), warehouse)
    merged = warehouse.read(SALES)
    is_rewritten = F.col(SALE_DATE).isin(dates)
    unaffected = merged.filter(~is_rewritten).withColumn("merge_action", F.lit(KEPT))
    return with_merge_action(
        merged.filter(is_rewritten), merge.versions, merge.replaced, "transaction_id"
    ).unionByName(unaffected)


def refresh_enriched_dates(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the sales feed into the enriched sales, rewriting only the affected date partitions.

    Return daily totals read back from the table, with a flag for the rewritten partitions.
    """
    warehouse = Warehouse(spark, target)
    dates = merge_into_enriched(open_star(spark, source), warehouse)
    totals = map(booked_total, ("net_revenue", "gross_margin"))
    return (
        amounts_to_cents(warehouse.read(ENRICHED_SALES))
        .groupBy(SALE_DATE)
        .agg(F.count("*").alias("row_count"), *totals)
        .withColumn("is_refreshed", F.col(SALE_DATE).isin(dates))
    )


def refresh_customer_features(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the sales feed into the enriched sales, then refresh and return the feature table."""
    star = open_star(spark, source)
    warehouse = Warehouse(spark, target)
    get_or_create_enriched_sales(star, warehouse)
    get_or_create_features(star, warehouse)
    merge_into_enriched(star, warehouse)
    recompute_stale_features(warehouse)
    return warehouse.read(CUSTOMER_FEATURES)


def upsert_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert new customers and tier changes into the customer dimension (SCD Type 1, no history).

    Return the merged table with each customer's merge action: inserted, updated or kept.
    """
    warehouse = Warehouse(spark, target)
    merge = merge_into_customers(open_star(spark, source), warehouse)
    merged = warehouse.read(CUSTOMERS)
    return with_merge_action(merged, merge.versions, merge.replaced, "customer_id")


def refresh_loyalty_tiers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Propagate customer feed tiers to the features and enriched sales, including historical rows.

    Return every sale with its tier from both updated tables and from the source customer dimension.
    """
    star = open_star(spark, source)
    warehouse = Warehouse(spark, target)
    get_or_create_enriched_sales(star, warehouse)
    get_or_create_features(star, warehouse)
    propagate_tiers(warehouse, get_latest_customers(star))

    tier = F.col("loyalty_tier")
    buyer_tiers = warehouse.read(CUSTOMER_FEATURES).select(
        "customer_id", tier.alias("feature_tier")
    )
    buyer_tiers = star.describe_totals(buyer_tiers, "customer_id", "loyalty_tier")
    buyer_tiers = buyer_tiers.withColumnRenamed("loyalty_tier", "previous_tier")
    return with_buyer_tiers(warehouse.read(ENRICHED_SALES), buyer_tiers).select(
        "transaction_id",
        "customer_id",
        SALE_DATE,
        "net_revenue",
        "previous_tier",
        tier,
        "feature_tier",
        (~tier.eqNullSafe(F.col("previous_tier"))).alias("is_changed"),
    )
