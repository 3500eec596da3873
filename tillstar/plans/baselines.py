"""Single-feature churn baselines, used to benchmark the model and detect target leakage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.curves import ranking_metrics, threshold_counts
from tillstar.operators.sampling import class_sizes
from tillstar.plans.features import RECENCY
from tillstar.plans.training_data import LABEL, MODEL_FEATURES, labelled_customers
from tillstar.sources.star import Source, open_star


def roc_auc_by_feature(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact ROC AUC of each feature, and of recency, used alone as a churn score.

    A feature negatively associated with churn scores below 0.5. An AUC near 0 or 1 indicates
    target leakage.
    """
    customers_df = labelled_customers(open_star(spark, source))
    unpivoted_df = customers_df.unpivot(
        LABEL, [*MODEL_FEATURES, RECENCY], "feature", "value"
    )
    return ranking_metrics(unpivoted_df, "value", LABEL, ["feature"]).select(
        "feature", "roc_auc"
    )


def average_precision(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact average precision of the baseline that ranks low spenders as highest risk."""
    metrics_df = ranking_metrics(_low_spend_scores(spark, source), "score", LABEL)
    return metrics_df.select(
        F.col("row_count").alias("customers"), "positives", "average_precision"
    )


def precision_recall_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return every point on the low-spend baseline's precision-recall and ROC curves.

    Customers whose total revenue is at or below the threshold are predicted to churn.
    """
    scored_df = _low_spend_scores(spark, source)
    class_counts = class_sizes(scored_df, LABEL)
    true_positives = F.col("true_positives")
    false_positives = F.col("false_positives")
    return threshold_counts(scored_df, "score", LABEL).select(
        (-F.col("score")).alias("revenue_threshold"),
        true_positives,
        false_positives,
        (true_positives / (true_positives + false_positives)).alias("precision"),
        F.try_divide(true_positives, F.lit(class_counts.get(1, 0))).alias("recall"),
        F.try_divide(false_positives, F.lit(class_counts.get(0, 0))).alias(
            "false_positive_rate"
        ),
    )


def _low_spend_scores(spark: SparkSession, source: Source) -> DataFrame:
    return labelled_customers(open_star(spark, source)).withColumn(
        "score", -F.col("total_revenue")
    )
