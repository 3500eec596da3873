"""Churn model training, evaluation and decision-support reports."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.money import (
    from_cents,
    divide_truncated,
    rounded_ratio,
    to_cents,
)
from tillstar.operators.curves import ranking_metrics
from tillstar.operators.frames import rebalance, create_summary_df, union_with_label
from tillstar.operators.logistic import (
    MAX_ITERATIONS,
    LogisticModel,
    fit_logistic,
    require_two_classes,
)
from tillstar.operators.ordering import with_row_number
from tillstar.operators.sampling import (
    TEST,
    TRAIN,
    class_sizes,
    holdout_sizes,
    sample_rows,
    stratified_split_column,
)
from tillstar.plans.features import (
    CHURN_DAYS,
    RECENCY,
    features_from_star,
    numeric_features,
    recency_features,
    snapshot_date,
)
from tillstar.plans.labels import CHURN_QUANTILE
from tillstar.plans.training_data import (
    LABEL,
    MODEL_FEATURES,
    SEED,
    TEST_FRACTION,
    drop_incomplete_customers,
    labelled_customers,
    rank_label,
    rank_label_sizes,
    materialize_recency,
)
from tillstar.reporting import report
from tillstar.session import run_concurrently
from tillstar.sources.schemas import SALE_DATE, SALES
from tillstar.sources.scratch import materialize
from tillstar.sources.star import Source, open_star

CATEGORIES = ("loyalty_tier", "primary_region")
PREVIEW_ROWS = 10


def prediction_columns(probability: Column) -> list[Column]:
    """Return ``churn_probability`` to four decimals and ``predicted_label`` from the unrounded value."""
    return [
        F.round(probability, 4).alias("churn_probability"),
        (probability > 0.5).cast("int").alias("predicted_label"),
    ]


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model and its customer dataset, with labels and train/test assignments."""

    model: LogisticModel
    customers: DataFrame

    def predictions(self, *extra_cols: str) -> DataFrame:
        """Return each customer's label, split and prediction, plus any ``extra_cols``."""
        scored_df = self.customers.withColumn("probability", self.model.probability())
        prediction_cols = prediction_columns(F.col("probability"))
        return scored_df.select(
            "customer_id", *extra_cols, LABEL, "split", *prediction_cols
        )

    def evaluation(self) -> DataFrame:
        """Return size, churn rate, ROC AUC and average precision per split, plus the iteration count."""
        scored_df = self.customers.withColumn("logit", self.model.logit())
        customer_count = F.col("row_count")
        auc = F.col("roc_auc")
        return ranking_metrics(scored_df, "logit", LABEL, ["split"]).select(
            "split",
            customer_count.alias("customers"),
            rounded_ratio(F.col("positives"), customer_count, 4).alias("churn_rate"),
            auc,
            F.when(auc.isNotNull(), F.col("average_precision")).alias(
                "average_precision"
            ),
            F.lit(self.model.iterations).alias("iterations"),
        )


def train(
    features_df: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    categories: Sequence[str] = (),
    sample_fraction: float = 1.0,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    quantile: float = CHURN_QUANTILE,
    penalty: float = 1.0,
    max_iterations: int = MAX_ITERATIONS,
) -> TrainingResult:
    """Clean, sample, label and split a customer feature table, then fit on the training set.

    Test rows do not affect the scaling, the one-hot encoding of ``categories`` or the weights.
    The table is scanned several times, so pass a stored or materialised one.
    """
    selected_df = drop_incomplete_customers(features_df, features, categories)
    if sample_fraction != 1:
        sample_df = sample_rows(selected_df, "customer_id", sample_fraction, seed)
        selected_df = materialize(rebalance(sample_df), "sample")
    recency_df = materialize_recency(selected_df)
    total = recency_df.count()
    class_counts = rank_label_sizes(total, quantile)
    balance_row = Row(LABEL, "customers", "share")
    report(
        "Class balance",
        [balance_row(k, n, round(n / total, 4)) for k, n in class_counts.items()],
    )
    require_two_classes(class_counts)

    label = rank_label(recency_df, quantile, total)
    labelled_df = recency_df.withColumn(LABEL, label)
    split = stratified_split_column(
        labelled_df, LABEL, "customer_id", test_fraction, seed, class_counts
    )
    customers_df = selected_df.withColumn(LABEL, label).withColumn("split", split)
    train_df = customers_df.filter(F.col("split") == TRAIN)
    train_counts = dict(
        Counter(class_counts) - Counter(holdout_sizes(class_counts, test_fraction))
    )
    model = fit_logistic(
        train_df, features, LABEL, penalty, max_iterations, categories, train_counts
    )
    return TrainingResult(model, model.with_effects(customers_df, "customer_id"))


def cross_validate(
    customers: DataFrame, c_values: Sequence[float], folds: int, max_iterations: int
) -> DataFrame:
    """Return training loss and validation ROC AUC per inverse regularisation strength C and ``fold``.

    ``is_best`` marks the rows of the C with the highest mean ROC AUC; ties go to the smallest C.
    """
    spark = customers.sparkSession
    trials = list(product(sorted(set(c_values)), range(folds)))

    def fit_fold(c_value: float, fold: int) -> LogisticModel:
        train_df = customers.filter(F.col("fold") != fold)
        return fit_logistic(
            train_df, MODEL_FEATURES, LABEL, 1 / c_value, max_iterations
        )

    models = []
    # Each fit caches its training data, so only the folds of one C value run concurrently.
    for start in range(0, len(trials), folds):
        models += run_concurrently(
            spark, [partial(fit_fold, *trial) for trial in trials[start:][:folds]]
        )
    penalties = [
        (
            trial,
            float(c_value),
            fold,
            sum(weight**2 for weight in model.weights) / c_value / 2,
        )
        for trial, ((c_value, fold), model) in enumerate(zip(trials, models))
    ]
    penalties = create_summary_df(
        spark, penalties, "trial int, c_value double, fold int, penalty double"
    )

    logits = F.posexplode(F.array(*(model.logit() for model in models))).alias(
        "trial", "logit"
    )
    scored_df = materialize(customers.select(LABEL, "fold", logits), "trial-scores")
    is_held_out = F.col("trial") % folds == F.col("fold")
    neg_margin = F.col("logit") * (1 - 2 * F.col(LABEL))
    log_loss = F.sum(
        F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
    ).alias("loss")
    metrics_df = ranking_metrics(
        scored_df.filter(is_held_out), "logit", LABEL, ["trial"]
    )
    results_df = (
        penalties.join(
            scored_df.filter(~is_held_out).groupBy("trial").agg(log_loss), "trial"
        )
        .join(metrics_df, "trial", "left")
        .withColumn(
            "mean_roc_auc", F.avg("roc_auc").over(Window.partitionBy("c_value"))
        )
    )
    # The unpartitioned window is safe: there is only one row per trial.
    best_c = F.first("c_value").over(
        Window.orderBy(F.desc_nulls_last("mean_roc_auc"), "c_value")
    )
    return results_df.select(
        "c_value",
        "fold",
        F.coalesce("row_count", F.lit(0)).alias("customers"),
        F.coalesce("positives", F.lit(0)).alias("churners"),
        (F.col("loss") + F.col("penalty")).alias("train_loss"),
        "roc_auc",
        "mean_roc_auc",
        (F.col("c_value") == best_c).alias("is_best"),
    )


def preview_test_predictions(
    predictions_df: DataFrame, k: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the predictions for the first ``k`` test customers, for a manual spot check."""
    return (
        predictions_df.filter(F.col("split") == TEST)
        .drop("split")
        .orderBy("customer_id")
        .limit(k)
    )


def churn_model_evaluation(spark: SparkSession, source: Source) -> DataFrame:
    """Train the model and return size, churn rate, ROC AUC and average precision per split."""
    return train(
        materialize(numeric_features(open_star(spark, source)), "features")
    ).evaluation()


def churn_model_with_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return predictions from a model that adds one-hot encoded loyalty tier and primary region."""
    features_df = materialize(features_from_star(open_star(spark, source)), "features")
    result = train(features_df, categories=CATEGORIES)
    report("Model quality with categories", result.evaluation())
    return result.predictions(*CATEGORIES)


def feature_coefficients(spark: SparkSession, source: Source) -> DataFrame:
    """Fit on all labelled customers and rank the features by standardised coefficient.

    A coefficient is the change in the log odds of churn per standard deviation of its feature.
    """
    model = fit_logistic(
        labelled_customers(open_star(spark, source)), MODEL_FEATURES, LABEL
    )
    return model.to_frame(spark).drop("iterations")


def churn_leakage_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare coefficients and ROC AUC with and without recency, to show the effect of leakage."""
    customers_df = labelled_customers(open_star(spark, source))
    baseline_model, leaky_model = run_concurrently(
        spark,
        [
            lambda: fit_logistic(customers_df, MODEL_FEATURES, LABEL),
            lambda: fit_logistic(customers_df, [*MODEL_FEATURES, RECENCY], LABEL),
        ],
    )
    models = {"without_recency": baseline_model, "with_recency": leaky_model}
    logits_df = customers_df.select(
        LABEL, *(model.logit().alias(name) for name, model in models.items())
    )
    scored_df = logits_df.unpivot(LABEL, list(models), "variant", "logit")
    metrics_df = ranking_metrics(scored_df, "logit", LABEL, ["variant"])
    weights_df = union_with_label(
        "variant", {name: model.to_frame(spark) for name, model in models.items()}
    )
    return weights_df.join(metrics_df, "variant").select(
        "variant",
        "feature",
        "coefficient",
        "roc_auc",
        F.col("row_count").alias("customers"),
    )


def churn_backtest(
    spark: SparkSession, source: Source, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Backtest the model and a recency-only baseline against churn labels at the snapshot date.

    The standard evaluation derives features and labels from the same sales. Here the model is
    trained and applied as of the last day on which a currently churned customer could have made a
    purchase, so the sales that determine the outcome cannot leak into either score.
    """
    star = open_star(spark, source)
    snapshot = F.lit(snapshot_date(star.sales())).cast("date")
    historical_star = star.with_table(
        SALES, star.sales().filter(F.datediff(snapshot, SALE_DATE) > churn_days)
    )
    customers_df = labelled_customers(historical_star)
    model = fit_logistic(customers_df, MODEL_FEATURES, LABEL)

    scorers = {"model": model.logit(), "recency": F.col(RECENCY).cast("double")}
    outcomes_df = recency_features(spark, star, churn_days).select("customer_id", LABEL)
    scored_df = (
        customers_df.select(
            "customer_id", *(score.alias(name) for name, score in scorers.items())
        )
        .join(outcomes_df, "customer_id")
        .unpivot(LABEL, list(scorers), "scorer", "value")
    )
    metrics_df = ranking_metrics(scored_df, "value", LABEL, ["scorer"])
    return metrics_df.withColumnsRenamed(
        {"row_count": "customers", "positives": "churners"}
    )


def lift_by_decile(scored_df: DataFrame) -> DataFrame:
    """Return predicted churn, actual churn and lift per decile of descending ``probability``."""
    class_counts = class_sizes(scored_df, LABEL)
    total_customers = F.lit(sum(class_counts.values()))
    total_churners = F.lit(class_counts.get(1, 0))
    with_sort_key_df = scored_df.withColumn("safety", -F.col("probability"))
    ranked_df = with_row_number(with_sort_key_df, ["safety", "customer_id"], "rank")
    decile = divide_truncated((F.col("rank") - 1) * 10, total_customers).cast("int") + 1
    # The unpartitioned window is safe: there are at most ten rows.
    cumulative_churners = F.sum("churners").over(Window.orderBy("decile"))
    return (
        ranked_df.groupBy(decile.alias("decile"))
        .agg(
            F.count("*").alias("customers"),
            F.sum(LABEL).alias("churners"),
            F.round(F.avg("probability"), 4).alias("predicted_rate"),
            rounded_ratio(F.sum(LABEL), F.count("*"), 4).alias("churn_rate"),
            F.round(
                F.try_divide(F.avg(LABEL) * total_customers, total_churners), 2
            ).alias("lift"),
        )
        .withColumn(
            "churners_caught", rounded_ratio(cumulative_churners, total_churners, 4)
        )
    )


def churn_lift_by_decile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute test set lift by decile, to estimate the reach of a campaign targeting high risk.

    Comparing predicted and actual rates also shows whether the probabilities are calibrated,
    which the revenue-at-risk report assumes.
    """
    result = train(materialize(numeric_features(open_star(spark, source)), "features"))
    test_df = result.customers.filter(F.col("split") == TEST)
    probability = result.model.probability().alias("probability")
    return lift_by_decile(
        materialize(test_df.select("customer_id", LABEL, probability), "scores")
    )


def threshold_costs(
    scored_df: DataFrame, intervention_cost: int, churn_cost: int
) -> DataFrame:
    """Compute the cost of each whole-percent threshold from ``probability`` and the label.

    Customers are aggregated into a 100-bin histogram before being expanded over the 99 thresholds.
    """
    probability = F.col("probability")
    percent = F.floor(probability * 100)
    highest_exceeded = F.when(probability > percent / 100, percent).otherwise(
        percent - 1
    )
    histogram_df = scored_df.groupBy(highest_exceeded.alias("highest_exceeded")).agg(
        F.count("*").alias("size"), F.sum(LABEL).alias("churned")
    )
    is_flagged = F.col("highest_exceeded") >= F.col("threshold_pct")
    cost = F.col("flagged") * intervention_cost + F.col("missed_churners") * churn_cost
    cost_window = Window.orderBy("total_cost", F.desc("threshold_pct"))
    return (
        histogram_df.withColumn(
            "threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(99)))
        )
        .groupBy("threshold_pct")
        .agg(
            F.sum("size").alias("customers"),
            F.sum("churned").alias("churners"),
            F.sum(F.when(is_flagged, F.col("size")).otherwise(0)).alias("flagged"),
            F.sum(F.when(is_flagged, 0).otherwise(F.col("churned"))).alias(
                "missed_churners"
            ),
        )
        .withColumn("total_cost", cost)
        .withColumn("is_best", F.row_number().over(cost_window) == 1)
        .orderBy("threshold_pct")
    )


def churn_threshold_by_cost(
    spark: SparkSession, source: Source, intervention_cost: int = 1, churn_cost: int = 5
) -> DataFrame:
    """Compute the cost of intervening above each threshold from 1% to 99% and mark the cheapest.

    Ties go to the highest threshold, since it targets the fewest customers.
    """
    return threshold_costs(
        _scored_customers(spark, source), intervention_cost, churn_cost
    )


def revenue_at_risk_by_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Compute expected churners and revenue at risk per loyalty tier."""
    star = open_star(spark, source)
    probability = F.col("probability")
    scored_df = _scored_customers(spark, star).select(
        "customer_id", "total_revenue", probability
    )
    return (
        star.describe_totals(scored_df, "customer_id", "loyalty_tier")
        .groupBy("loyalty_tier")
        .agg(
            F.count("*").alias("customers"),
            from_cents(F.sum(to_cents("total_revenue"))).alias("total_revenue"),
            F.round(F.sum(probability), 2).alias("expected_churners"),
            F.round(F.sum(probability * F.col("total_revenue")), 2).alias(
                "revenue_at_risk"
            ),
        )
    )


def _scored_customers(spark: SparkSession, source: Source) -> DataFrame:
    customers_df = labelled_customers(open_star(spark, source))
    model = fit_logistic(customers_df, MODEL_FEATURES, LABEL)
    return customers_df.withColumn("probability", model.probability())
