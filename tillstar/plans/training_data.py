"""Churn model training data: complete feature rows, a rank-based label and a train/test split.

The model does not use the stored 60-day label, which collapses to one class when nearly all
customers buy often. Instead, the 25% of customers who purchased least recently are labelled churned.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.money import rounded_ratio
from tillstar.operators.ordering import top_n_predicate, with_row_number
from tillstar.operators.sampling import sample_rows, stratified_split_column
from tillstar.plans.features import CHURN_DAYS, RECENCY, numeric_features
from tillstar.plans.labels import CHURN_QUANTILE
from tillstar.reporting import report
from tillstar.sources.scratch import materialize
from tillstar.sources.star import Source, Star, open_star

# Numeric columns of the feature table that are allowed as model inputs.
MODEL_FEATURES = (
    "total_gross_revenue",
    "total_discount",
    "total_revenue",
    "total_cost",
    "total_gross_margin",
    "total_quantity",
    "transaction_count",
    "promoted_transaction_count",
    "avg_discount_pct",
    "distinct_categories",
    "distinct_brands",
    "distinct_stores",
    "distinct_promotion_types",
    "avg_transaction_value",
    "gross_margin_pct",
    "promo_transaction_pct",
    "customer_tenure_days",
)
LABEL = "churn_label"

# Defaults for quick-run samples and for the train/test split.
SAMPLE_FRACTION = 0.005
TEST_FRACTION = 0.2
SEED = 42


def drop_incomplete_customers(
    features_df: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Drop customers with a null or NaN in ``features`` or recency; no values are imputed.

    ``extra_columns`` are passed through unchecked. Recency is rejected as a feature to prevent
    target leakage: the label is derived from it, so a model would only learn the labelling rule.
    """
    leaky_features = sorted(
        {RECENCY, LABEL, "last_purchase_date"} & {name.lower() for name in features}
    )
    if leaky_features:
        raise ValueError(
            f"the label is derived from {leaky_features}, which therefore cannot be features"
        )
    required = [*features, RECENCY]
    return features_df.select("customer_id", *extra_columns, *required).dropna(
        subset=required
    )


def rank_label(
    customers: DataFrame, quantile: float = CHURN_QUANTILE, count: int | None = None
) -> Column:
    """Build a label column: 1 for customers beyond ``quantile`` by recency, then id; otherwise 0.

    The id breaks ties, so the class sizes are fixed even if all recencies are equal. Pass the
    customer ``count``, if known, to avoid recounting.
    """
    num_retained = _retained_count(count or customers.count(), quantile)
    return (
        ~top_n_predicate(
            customers, [F.col(RECENCY), F.col("customer_id")], num_retained
        )
    ).cast("int")


def rank_label_sizes(count: int, quantile: float = CHURN_QUANTILE) -> dict[int, int]:
    """Return the rank label's class sizes for ``count`` customers, omitting empty classes."""
    num_retained = _retained_count(count, quantile)
    return {
        label: size
        for label, size in enumerate([num_retained, count - num_retained])
        if size
    }


def rank_by_recency(
    customers: DataFrame, quantile: float = CHURN_QUANTILE
) -> DataFrame:
    """Add each customer's exact 1-based ``recency_position`` and the resulting rank label."""
    ranked = with_row_number(customers, [RECENCY, "customer_id"], "recency_position")
    is_churned = F.col("recency_position") > _retained_count(
        customers.count(), quantile
    )
    return ranked.withColumn(LABEL, is_churned.cast("int"))


def materialize_recency(customers: DataFrame) -> DataFrame:
    """Materialize customer id and recency, which labelling and splitting scan repeatedly."""
    return materialize(customers.select("customer_id", RECENCY), "recency")


def labelled_customers(star: Star) -> DataFrame:
    """Materialize the ``model_input`` rows for cheap repeated scans and add the rank label."""
    customers = materialize(
        drop_incomplete_customers(numeric_features(star)), "model-input"
    )
    return customers.withColumn(LABEL, rank_label(customers))


def split_summary(customers: DataFrame) -> DataFrame:
    """Compute the customer count and churn rate per split."""
    return customers.groupBy("split").agg(
        F.count("*").alias("customers"),
        rounded_ratio(F.sum(LABEL), F.count("*"), 4).alias("churn_rate"),
    )


def model_input(
    spark: SparkSession, source: Source, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return the model features and recency (the label's source) for customers missing neither."""
    return drop_incomplete_customers(
        numeric_features(open_star(spark, source)), features
    )


def sample_model_input(
    spark: SparkSession,
    source: Source,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return a reproducible random sample of ``model_input`` for quick runs.

    The sampling predicate depends only on the customer id, so Spark pushes it below the aggregation
    and only the sampled customers' sales are joined and shuffled.
    """
    return sample_rows(model_input(spark, source), "customer_id", fraction, seed)


def churn_label_rank(
    spark: SparkSession, source: Source, quantile: float = CHURN_QUANTILE
) -> DataFrame:
    """Return the exact rank by recency, then id, and the label for customers with all features."""
    return rank_by_recency(materialize_recency(model_input(spark, source)), quantile)


def churn_label_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rank label's class balance and its agreement with the 60-day label."""
    customers = materialize_recency(model_input(spark, source))
    threshold_label = (F.col(RECENCY) > CHURN_DAYS).cast("int").alias("threshold_label")
    labels = (rank_label(customers).alias("rank_label"), threshold_label)
    label_counts = customers.groupBy(*labels).agg(F.count("*").alias("customers"))
    # These windows process at most four rows, so a single partition is safe.
    total_customers = F.sum("customers").over(Window.partitionBy())
    rank_class_size = F.sum("customers").over(Window.partitionBy("rank_label"))
    return label_counts.withColumns(
        {
            "customer_share": rounded_ratio(F.col("customers"), total_customers, 4),
            "rank_class_share": rounded_ratio(rank_class_size, total_customers, 4),
        }
    )


def stratified_split(
    spark: SparkSession,
    source: Source,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Randomly assign labelled customers to train and test sets with the same churn rate."""
    customers = materialize_recency(model_input(spark, source))
    labelled_df = customers.select("customer_id", rank_label(customers).alias(LABEL))
    split_column = stratified_split_column(
        labelled_df, LABEL, "customer_id", test_fraction, seed
    )
    split_df = labelled_df.withColumn("split", split_column)
    report("Customers per split", split_summary(split_df))
    return split_df


def _retained_count(customers: int, quantile: float) -> int:
    if not 0 <= quantile <= 1:
        raise ValueError(f"the quantile must lie between 0 and 1, not {quantile}")
    return math.floor(Fraction(str(quantile)) * customers)
