"""Jobs that train, save and apply the churn model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs import refresh
from tillstar.jobs.feature_table import get_or_create_features
from tillstar.jobs.load import load_missing_tables
from tillstar.operators.encoding import FeatureScale, fit_scaling, standardize
from tillstar.operators.frames import create_summary_df
from tillstar.operators.logistic import MAX_ITERATIONS, LogisticModel, fit_logistic
from tillstar.plans.churn_model import (
    TrainingResult,
    cross_validate,
    preview_test_predictions,
    prediction_columns,
    train,
)
from tillstar.plans.features import RECENCY
from tillstar.plans.labels import CHURN_QUANTILE
from tillstar.plans.training_data import (
    LABEL,
    MODEL_FEATURES,
    SEED,
    TEST_FRACTION,
    drop_incomplete_customers,
    model_input,
    rank_label,
    rank_by_recency,
    materialize_recency,
)
from tillstar.reporting import report
from tillstar.session import run_concurrently
from tillstar.sources.schemas import CUSTOMER_FEATURES, CUSTOMER_FEED, SALES_FEED
from tillstar.sources.scratch import materialize
from tillstar.sources.star import Source, Star, open_star
from tillstar.sources.warehouse import Warehouse

SCALING = "feature_scaling"
# Each job writes its own model table to avoid overwriting a model that another job scores with.
MODEL = "churn_model"
TRAINED_MODEL = "churn_model_trained"
TUNED_MODEL = "churn_model_tuned"
TRIALS = "churn_model_trials"
EVALUATION = "churn_model_evaluation"
PREDICTIONS = "churn_predictions"
SCORES = "churn_scores"


def save_training_results(result: TrainingResult, warehouse: Warehouse) -> None:
    """Save the model, evaluation metrics and predictions, and log a preview of each."""
    spark = warehouse.spark
    weights = result.model.to_frame(spark)
    run_concurrently(
        spark,
        [
            lambda: warehouse.write(EVALUATION, result.evaluation()),
            lambda: warehouse.write(PREDICTIONS, result.predictions()),
            lambda: warehouse.write(TRAINED_MODEL, weights),
        ],
    )
    report("Size, churn rate and quality per split", warehouse.read(EVALUATION))
    report(
        "Standardised weights, largest first", weights.select("feature", "coefficient")
    )
    report("Test predictions", preview_test_predictions(warehouse.read(PREDICTIONS)))


def load_scaling(warehouse: Warehouse) -> list[FeatureScale]:
    """Load the scaling parameters saved by ``standardize_features`` for use on other customers."""
    return [
        FeatureScale(*row)
        for row in warehouse.read(SCALING).orderBy("feature").collect()
    ]


def standardize_features(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Scale complete customer records to zero mean and unit population standard deviation.

    The means and scales are saved to a table so the same scaling can be applied to new rows.
    """
    customers = materialize(model_input(spark, source), "model-input")
    scaling = fit_scaling(customers, MODEL_FEATURES)
    schema = "feature string, feature_mean double, feature_scale double"
    Warehouse(spark, target).write(
        SCALING, create_summary_df(spark, scaling, schema).coalesce(1)
    )
    return standardize(customers, scaling, "customer_id")


def train_churn_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    features: Sequence[str] = MODEL_FEATURES,
    sample_fraction: float = 1.0,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    quantile: float = CHURN_QUANTILE,
    penalty: float = 1.0,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train and evaluate the churn model on the stored feature table; return its predictions.

    The source is read only if the target has no feature table yet. Training is distributed, so
    sampling is optional and only saves time. The model is saved as ``churn_model_trained``.
    """
    warehouse = Warehouse(spark, target)
    result = train(
        get_or_create_features(open_star(spark, source), warehouse),
        features,
        sample_fraction=sample_fraction,
        test_fraction=test_fraction,
        seed=seed,
        quantile=quantile,
        penalty=penalty,
        max_iterations=max_iterations,
    )
    save_training_results(result, warehouse)
    return warehouse.read(PREDICTIONS)


def tune_churn_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    quantile: float = CHURN_QUANTILE,
    c_values: Sequence[float] = (0.01, 0.1, 1.0, 10.0),
    max_iterations: int = MAX_ITERATIONS,
    folds: int = 5,
) -> DataFrame:
    """Tune regularization by cross-validated ROC AUC and return one row per C value and fold.

    The penalty is ``1 / C``. Folds are assigned round-robin in recency order to stratify by churn.
    The best model is refit on all complete customer records and saved as ``churn_model_tuned``.
    """
    if folds < 2 or min(c_values, default=0) <= 0:
        raise ValueError(
            "tuning needs at least two folds and one value, and positive values only"
        )
    warehouse = Warehouse(spark, target)
    complete_rows = drop_incomplete_customers(
        get_or_create_features(open_star(spark, source), warehouse)
    )
    fold = F.col("recency_position") % folds
    customers = materialize(
        rank_by_recency(complete_rows, quantile).withColumn("fold", fold), "folds"
    )
    warehouse.write(TRIALS, cross_validate(customers, c_values, folds, max_iterations))

    best_c = warehouse.read(TRIALS).filter("is_best").first().c_value
    model = fit_logistic(customers, MODEL_FEATURES, LABEL, 1 / best_c, max_iterations)
    best_params = {
        "c_value": best_c,
        "churn_quantile": quantile,
        "max_iterations": max_iterations,
    }
    param_columns = {name: F.lit(value) for name, value in best_params.items()}
    warehouse.write(TUNED_MODEL, model.to_frame(spark).withColumns(param_columns))
    return warehouse.read(TRIALS)


def score_customers(
    spark: SparkSession, source: Source, target: str | None = None, model: str = MODEL
) -> DataFrame:
    """Score every customer in the feature table with a saved model and write the scores.

    If the target lacks the default model, it is trained on all complete customer records. Existing
    models are never refit. Customers with missing features are kept with a null score.
    """
    warehouse = Warehouse(spark, target)
    get_or_create_features(open_star(spark, source), warehouse)
    return _write_scores(warehouse, _load_model(warehouse, model))


def refresh_churn_scores(
    spark: SparkSession, source: Source, target: str | None = None, model: str = MODEL
) -> DataFrame:
    """Run the daily refresh: merge both change feeds, update the features and rescore all buyers.

    Once the target has its tables and model, only the feeds are read from the source. The feeds
    never affect the model. Every step is idempotent and scoring runs last, so an interrupted run
    leaves the previous scores intact and can be retried.
    """
    star = open_star(spark, source)
    warehouse = Warehouse(spark, target)
    feeds = {name: star.table(name) for name in (SALES_FEED, CUSTOMER_FEED)}
    load_missing_tables(star, warehouse)
    get_or_create_features(star, warehouse)
    fitted_model = _load_model(warehouse, model)

    def open_target_star() -> Star:
        return Star(lambda name: feeds[name] if name in feeds else warehouse.read(name))

    customer_merge = refresh.merge_into_customers(open_target_star(), warehouse)
    latest_sales = refresh.get_latest_sales(open_target_star())
    refresh.merge_into_sales(open_target_star(), warehouse, latest_sales)
    refresh.merge_into_enriched(open_target_star(), warehouse, latest_sales)
    refresh.propagate_tiers(warehouse, customer_merge.versions)
    refresh.recompute_stale_features(warehouse)
    extra_columns = (
        "loyalty_tier",
        "transaction_count",
        "total_revenue",
        RECENCY,
        LABEL,
    )
    return _write_scores(warehouse, fitted_model, *extra_columns).drop(
        "predicted_label"
    )


def _load_model(warehouse: Warehouse, name: str) -> LogisticModel:
    if name == MODEL and not warehouse.has(MODEL):
        complete_rows = drop_incomplete_customers(warehouse.read(CUSTOMER_FEATURES))
        training_data = complete_rows.withColumn(
            LABEL, rank_label(materialize_recency(complete_rows))
        )
        fitted_model = fit_logistic(training_data, MODEL_FEATURES, LABEL)
        warehouse.write(MODEL, fitted_model.to_frame(warehouse.spark))
    return LogisticModel.from_frame(warehouse.read(name))


def _write_scores(
    warehouse: Warehouse, model: LogisticModel, *extra_columns: str
) -> DataFrame:
    customers = warehouse.read(CUSTOMER_FEATURES)
    probability = F.col("probability")
    scored = customers.withColumn(
        "probability", F.nanvl(model.probability(), F.lit(None))
    )
    is_scored = probability.isNotNull().alias("is_scored")
    scores = scored.select(
        "customer_id", *extra_columns, is_scored, *prediction_columns(probability)
    )
    warehouse.write(SCORES, scores)
    return warehouse.read(SCORES)
