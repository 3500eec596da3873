"""Key skew diagnostics for sales, and revenue by store under each skew mitigation strategy.

Null is treated as a regular key value because a shuffle sends all nulls to the same partition.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.money import exact_sum, round_exact_amount
from tillstar.operators import skew
from tillstar.operators.frames import union_with_label
from tillstar.operators.frequent import heavy_hitters, null_safe_isin
from tillstar.plans.metrics import descending_order, sales_with_measures
from tillstar.plans.synthetic import (
    CHURN_CUTOFF,
    CHURNER_SHARE,
    StarSize,
    generate_star,
)
from tillstar.reporting import log, report
from tillstar.sources.schemas import CUSTOMERS, DIMENSIONS, SALE_DATE, SALES, STORES
from tillstar.sources.scratch import materialize
from tillstar.sources.star import Source, Star, open_star

FOREIGN_KEYS = tuple(DIMENSIONS)
TOP_KEY_COUNT = 5

_SEVERITY_COLUMNS = ("hot_key_share_pct", "max_to_median_ratio")


def store_skew_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single-row summary of sales skew across stores."""
    counts = skew.key_counts(open_star(spark, source).sales(), "store_id")
    store_count = F.col("num_distinct_keys").alias("num_distinct_stores")
    return skew.skew_summary(counts).select(
        "max_rows", "median_rows", "min_rows", store_count, *_SEVERITY_COLUMNS
    )


def hot_keys(spark: SparkSession, source: Source, k: int = TOP_KEY_COUNT) -> DataFrame:
    """Return the ``k`` most frequent values of each foreign key, with exact counts."""
    sales = open_star(spark, source).sales()

    def get_top_values(key: str) -> DataFrame:
        counts = skew.key_counts(
            sales.select(F.col(key).alias("key_value")), "key_value"
        )
        return skew.top_keys(counts, "key_value", k)

    rank_window = Window.partitionBy("key_column").orderBy(
        *skew.key_count_order("key_value")
    )
    return union_with_label(
        "key_column", {key: get_top_values(key) for key in FOREIGN_KEYS}
    ).select(
        "key_column",
        F.row_number().over(rank_window).alias("key_rank"),
        "key_value",
        "row_count",
    )


def hot_keys_approx(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find foreign key values present in at least ``min_share`` of sales, using bounded memory.

    Useful as a cheap check before a large join: unlike ``hot_keys``, it never shuffles all customers.
    """
    frequent_keys = heavy_hitters(
        open_star(spark, source).sales(), FOREIGN_KEYS, min_share
    )
    return frequent_keys.withColumnRenamed("row_count", "estimated_rows")


def skew_tier_by_key(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend each key's mitigation tier for joins and for windows or wide aggregations."""
    return _skew_summaries(spark, source, [*FOREIGN_KEYS, SALE_DATE]).select(
        "key_column",
        "num_distinct_keys",
        "max_rows",
        "median_rows",
        *_SEVERITY_COLUMNS,
        skew.mitigation_tier().alias("join_tier"),
        skew.mitigation_tier(wide_state=True).alias("wide_tier"),
    )


def salt_count(
    spark: SparkSession, source: Source, partitions: int = 200, target_pct: float = 1
) -> DataFrame:
    """Compute the salt count for each foreign key from its hottest value's share of sales."""
    salts = skew.required_salt_count(partitions, target_pct).alias("salts")
    summaries = _skew_summaries(spark, source, FOREIGN_KEYS)
    return summaries.select("key_column", "total_rows", "max_rows", salts)


def store_pair_counts(
    spark: SparkSession, source: Source, k: int = TOP_KEY_COUNT
) -> DataFrame:
    """Return the ``k`` stores that would produce the most rows in a sales self-join on store ID."""
    join_sizes = skew.self_join_sizes(open_star(spark, source).sales(), "store_id")
    top_stores = skew.top_keys(join_sizes, "store_id", k)
    pair_count = F.col("pair_count")
    overflow_error = F.raise_error(
        "a store has too many pairs for 64 bits; use skew.self_join_sizes"
    )
    checked_count = F.when(
        pair_count <= 2**63 - 1, pair_count.cast("long")
    ).otherwise(overflow_error)
    return top_stores.select("store_id", checked_count.alias("pair_count"))


def revenue_by_store_salted(
    spark: SparkSession, source: Source, salts: int = skew.SALTS
) -> DataFrame:
    """Compute net revenue per store, highest first, salting each store into ``salts`` buckets."""
    sales = sales_with_measures(open_star(spark, source))
    stores = skew.salted_aggregate(
        sales, "store_id", {"net": exact_sum}, "transaction_id", salts
    )
    return _with_revenue(stores).orderBy(*descending_order("store_id"))


def revenue_by_store_split(
    spark: SparkSession, source: Source, hot_parallelism: int = skew.HOT_PARALLELISM
) -> DataFrame:
    """Compute net revenue per store, highest first, isolating the hottest non-null store ID."""
    star = open_star(spark, source)
    counts = skew.key_counts(star.sales().dropna(subset="store_id"), "store_id")
    hot_store_ids = [
        row.store_id for row in skew.top_keys(counts, "store_id", 1).collect()
    ]
    stores = skew.split_aggregate(
        sales_with_measures(star),
        "store_id",
        {"net": exact_sum},
        "transaction_id",
        hot_store_ids,
        hot_parallelism,
    )
    flagged_stores = _with_revenue(stores).withColumn(
        "is_hot", null_safe_isin("store_id", hot_store_ids)
    )
    return flagged_stores.orderBy(*descending_order("store_id"))


def diagnose_and_mitigate_skew(spark: SparkSession, source: Source) -> DataFrame:
    """Measure store skew and use the recommended tier to compute sales and net revenue per store.

    The diagnosis is logged and added to every row. All tiers produce the same totals.
    """
    stores, diagnosis = _store_totals_with_diagnosis(open_star(spark, source))
    return stores.withColumns(diagnosis).orderBy(*descending_order("store_id"))


def load_test_skew_tiers(
    spark: SparkSession,
    source: Source,
    hot_shares_pct: Sequence[int] = (1, 10, 50, 90),
    churner_share: float = CHURNER_SHARE,
    cutoff: date = CHURN_CUTOFF,
    sales: int | None = None,
    customers: int | None = None,
    stores: int = StarSize.stores,
) -> DataFrame:
    """Diagnose and mitigate skew in synthetic datasets that differ only in the hot store's share.

    The default shares exercise all four tiers. Sales and customer counts default to those of the
    source. The output includes every store, even those without sales.
    """
    star = open_star(spark, source)
    sales = star.table(SALES).count() if sales is None else sales
    customers = star.table(CUSTOMERS).count() if customers is None else customers
    size = StarSize(sales, customers, stores)

    def run_scenario(share_pct: int) -> DataFrame:
        synthetic_star = generate_star(
            spark, size, share_pct / 100, churner_share, cutoff
        )
        log.info("Load test with %d%% of the sales in one store", share_pct)
        totals, diagnosis = _store_totals_with_diagnosis(synthetic_star)
        all_stores = (
            synthetic_star.table(STORES)
            .select("store_id")
            .join(totals, "store_id", "left")
        )
        return all_stores.fillna(0, "row_count").withColumns(diagnosis)

    return union_with_label(
        "hot_share_pct",
        {share_pct: run_scenario(share_pct) for share_pct in hot_shares_pct},
    )


def aggregate_stores_for_tier(
    sales: DataFrame, tier: str, hot_store_ids: Sequence[int | None]
) -> DataFrame:
    """Sum the ``lines`` and ``net`` measures per store using the given mitigation ``tier``.

    With ``AQE``, partial aggregation handles the hot store and skewed joins in ``sales`` are split.
    """
    measures = {"lines": F.sum, "net": exact_sum}
    if tier == skew.SPLIT:
        return skew.split_aggregate(
            sales, "store_id", measures, "transaction_id", hot_store_ids
        )
    if tier == skew.SALT:
        return skew.salted_aggregate(sales, "store_id", measures, "transaction_id")
    stores = skew.plain_aggregate(sales, ["store_id"], measures)
    if tier == skew.AQE:
        with skew.adaptive_skew_joins(sales.sparkSession):
            return materialize(stores, "store-totals")
    return stores


def _store_totals_with_diagnosis(star: Star) -> tuple[DataFrame, dict[str, Column]]:
    counts = materialize(skew.key_counts(star.sales(), "store_id"), "store-counts")
    diagnosis = (
        skew.skew_summary(counts).withColumn("tier", skew.mitigation_tier()).first()
    )
    top_stores = skew.top_keys(counts, "store_id", TOP_KEY_COUNT).collect()
    report("Store skew", [diagnosis])
    report("Busiest stores", top_stores)
    log.info("Recommended tier for %d sales: %s", diagnosis.total_rows, diagnosis.tier)

    hot_store_ids = [row.store_id for row in top_stores[:1]]
    stores = aggregate_stores_for_tier(
        sales_with_measures(star), diagnosis.tier, hot_store_ids
    )
    severity = {
        name: F.lit(diagnosis[name]).cast("double") for name in _SEVERITY_COLUMNS
    }
    stores = _with_revenue(stores.withColumnRenamed("lines", "row_count"))
    return stores, severity | {"tier": F.lit(diagnosis.tier)}


def _skew_summaries(
    spark: SparkSession, source: Source, keys: Sequence[str]
) -> DataFrame:
    sales = open_star(spark, source).sales()
    summaries = {key: skew.skew_summary(skew.key_counts(sales, key)) for key in keys}
    return union_with_label("key_column", summaries)


def _with_revenue(stores: DataFrame) -> DataFrame:
    return stores.withColumn("total_net_revenue", round_exact_amount("net")).drop("net")
