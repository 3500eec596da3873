"""Exact ranking metrics for a score against a 0/1 label.

MLlib's evaluator bins scores by default, handles one score at a time, and interpolates the
precision-recall curve. These operators use every distinct score, for any number of groups at once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.ordering import running_totals
from tillstar.sources.scratch import materialize


def threshold_counts(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return label counts per group and distinct ``score``, which must not be null.

    ``positives`` and ``negatives`` count the rows with exactly that score; ``true_positives`` and
    ``false_positives`` count those at or above it.
    """
    is_positive = F.col(label) == 1
    score_counts = df.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    keyed_df = materialize(score_counts, "scores").withColumn(
        "_falling", -F.col("score")
    )
    sum_cols = {
        "true_positives": F.col("positives"),
        "false_positives": F.col("negatives"),
    }
    return running_totals(keyed_df, ["_falling"], sum_cols, by).drop("_falling")


def ranking_metrics(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count, positives, roc_auc, average_precision`` per group, or overall.

    ROC AUC is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counting as half; it is null if either class is absent. Average precision sums precision
    times the gain in recall over the distinct scores; it is null if there are no positives.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    true_positives = F.col("true_positives")
    concordant_pairs = F.sum(negatives * (true_positives - positives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    precision = true_positives / (true_positives + F.col("false_positives"))
    return (
        threshold_counts(df, score, label, by)
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum(positives + negatives), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(positives), F.lit(0)).alias("positives"),
            F.try_divide(concordant_pairs, total_pairs).alias("roc_auc"),
            F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
                "average_precision"
            ),
        )
    )
