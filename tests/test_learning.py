"""Tests for sampling, encoding, model fitting and ranking metrics against known results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_rows_equal, create_df
from tillstar.operators.curves import ranking_metrics
from tillstar.operators.encoding import Indicators, fit_scaling, standardize
from tillstar.operators.logistic import LogisticModel, fit_logistic
from tillstar.operators.sampling import sample_rows, stratified_split_column


def create_training_df(spark, features: np.ndarray, labels: np.ndarray):
    feature_cols = [f"x{i}" for i in range(features.shape[1])]
    rows = [
        (*values, label) for values, label in zip(features.tolist(), labels.tolist())
    ]
    return (
        create_df(
            spark,
            rows,
            ", ".join(f"{name} double" for name in feature_cols) + ", label int",
        ),
        feature_cols,
    )


def with_split(df):
    return df.withColumn(
        "split", stratified_split_column(df, "label", "id", 0.2, seed=42)
    )


def test_sample_depends_only_on_keys_and_seed(spark):
    df = spark.range(40_000)
    sample_df = sample_rows(df, "id", 0.1, seed=1)
    assert sample_df.count() == pytest.approx(4000, abs=250)
    assert sample_df.filter("id < 20000").count() == pytest.approx(2000, abs=180)
    assert_rows_equal(sample_df, sample_rows(df.repartition(7), "id", 0.1, seed=1))
    assert sample_df.intersect(sample_rows(df, "id", 0.1, seed=2)).count() < 500


@pytest.mark.parametrize(
    ("negatives", "positives", "for_testing"),
    [(75, 25, {0: 15, 1: 5}), (13, 2, {0: 3})],
)
def test_stratified_split_applies_test_fraction_per_class(
    spark, negatives, positives, for_testing
):
    df = spark.range(negatives + positives).selectExpr(
        "id", f"int(id < {positives}) AS label"
    )
    split_df = with_split(df)
    assert (
        dict(split_df.filter("split = 'test'").groupBy("label").count().collect())
        == for_testing
    )
    assert_rows_equal(split_df.drop("split"), df)


def test_stratified_split_is_independent_of_row_and_id_order(spark):
    df = spark.range(5000).selectExpr("id", "int(id % 4 = 0) AS label")
    split_df = with_split(df)
    assert_rows_equal(split_df, with_split(df.orderBy(F.desc("id"))))
    assert split_df.filter("split = 'test' AND id < 2500").count() == pytest.approx(
        500, abs=60
    )


def test_scaling_uses_population_stddev_of_training_data(spark):
    train_df = create_df(
        spark, [(1, 0.1), (3, 0.1)] * 21, "x int, constant double"
    ).repartition(5)
    scaling = fit_scaling(train_df, ["x", "constant"])
    test_df = create_df(spark, [(1, 0.1), (5, 2.1)], "x int, constant double")
    assert_rows_equal(
        standardize(test_df, scaling), [(-1.0, 0.0), (3.0, 2.0)], tolerance=1e-12
    )


def test_indicators_distinguish_null_and_case_and_ignore_unseen_values(spark):
    train_df = create_df(
        spark, [("gold",), ("Gold",), (None,), ("gold",)], "tier string"
    )
    test_df = create_df(spark, [(None,), ("Gold",), ("gold",), ("new",)], "tier string")
    encoded_df = Indicators.learn(train_df, "tier").assign(
        test_df, "value", [1.0, 2.0, 3.0], "tier"
    )
    assert_rows_equal(
        encoded_df, [(None, 1.0), ("Gold", 2.0), ("gold", 3.0), ("new", 0.0)]
    )


def test_fit_handles_high_cardinality_categorical_feature(spark):
    df = spark.range(10_000).selectExpr(
        "id",
        "id % 7 AS x",
        "string(id % 2500) AS region",
        "int(id % 2500 < 600) AS label",
    )
    model = fit_logistic(df, ["x"], "label", categories=["region"])
    is_correct = (model.probability() > 0.5) == (F.col("label") == 1)
    assert model.with_effects(df, "id").filter(is_correct).count() == 10_000


def test_fit_handles_nearly_collinear_features(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=200)
    labels = rng.integers(0, 2, 200)
    df, feature_cols = create_training_df(
        spark, np.column_stack([base, base + labels * 1e-3]), labels
    )
    model = fit_logistic(df, feature_cols, "label", penalty=1e-6)
    assert (
        df.filter((model.probability() > 0.5) == (F.col("label") == 1)).count() == 200
    )


@pytest.mark.parametrize(
    "shape", ["collinear", "one_extreme_row", "separable", "few_rows"]
)
def test_fit_converges_to_minimum_loss(spark, shape):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(6 if shape == "few_rows" else 600, 4)) * [1, 50, 0.01, 3]
    near_duplicate = base[:, 0] + rng.normal(size=len(base)) * 1e-3
    features = np.column_stack(
        [base, base[:, 0] - base[:, 3], near_duplicate, np.full(len(base), 0.1)]
    )
    noise = 0 if shape == "separable" else rng.logistic(size=len(base))
    labels = (base[:, 0] + base[:, 2] * 80 + noise > 0.3).astype(int)
    if shape == "one_extreme_row":
        features[0, :6] *= 20_000

    df, feature_cols = create_training_df(spark, features, labels)
    model = fit_logistic(df, feature_cols, "label")
    scaled = brute_force.standardized(features)
    optimal_weights = brute_force.fit_optimal_weights(scaled, labels)
    fitted_weights = np.array([*model.weights, model.intercept])
    min_loss = brute_force.regularized_log_loss(scaled, labels, optimal_weights)
    assert (
        brute_force.regularized_log_loss(scaled, labels, fitted_weights)
        < min_loss * 1.00001
    )
    actual = [
        probability for (probability,) in df.select(model.probability()).collect()
    ]
    assert actual == pytest.approx(
        brute_force.predict_probabilities(scaled, optimal_weights), abs=1e-3
    )


def test_constant_features_predict_base_rate(spark):
    df, feature_cols = create_training_df(
        spark, np.ones((8, 2)), np.array([1, 1, 0, 0, 0, 0, 0, 0])
    )
    model = fit_logistic(df, feature_cols, "label")
    assert df.select(model.probability()).first()[0] == pytest.approx(0.25)


def test_model_round_trips_through_dataframe(spark):
    rng = np.random.default_rng(5)
    df, feature_cols = create_training_df(
        spark, rng.normal(size=(40, 3)), rng.integers(0, 2, 40)
    )
    model = fit_logistic(df, feature_cols, "label")
    restored = LogisticModel.from_frame(model.to_frame(spark).repartition(3))
    assert_rows_equal(
        df.select(restored.logit()), df.select(model.logit()), tolerance=1e-12
    )


@pytest.mark.parametrize("size", [0, 3])
def test_fit_requires_two_classes(spark, size):
    df, feature_cols = create_training_df(spark, np.ones((size, 1)), np.ones(size, int))
    with pytest.raises(ValueError, match="two classes"):
        fit_logistic(df, feature_cols, "label")


def test_ranking_metrics_match_known_values(spark):
    cases = {
        "mixed": [(0.2, 0), (0.6, 0), (0.5, 1), (0.9, 1)],
        "tied": [(0.0, 0), (-0.0, 0), (0.0, 0), (-0.0, 1)],
        "no positives": [(0.3, 0)],
        None: [(0.3, 1)],
    }
    rows = [(case, *row) for case, case_rows in cases.items() for row in case_rows]
    scores_df = create_df(spark, rows, "case string, score double, label int")
    assert_rows_equal(
        ranking_metrics(scores_df, "score", "label", ["case"]),
        [
            ("mixed", 4, 2, 0.75, 5 / 6),
            ("tied", 4, 1, 0.5, 0.25),
            ("no positives", 1, 0, None, None),
            (None, 1, 1, None, 1.0),
        ],
    )


def test_ranking_metrics_match_brute_force(spark):
    rng = np.random.default_rng(11)
    labels = rng.integers(0, 2, 3000)
    scores = np.where(
        rng.random(3000) < 1 / 3, 0.5, (rng.normal(size=3000) + labels).round(2)
    )
    df, _ = create_training_df(spark, scores[:, None], labels)
    actual = ranking_metrics(df, "x0", "label").first()
    assert actual.roc_auc == pytest.approx(
        brute_force.roc_auc(scores, labels), abs=1e-12
    )
    expected = brute_force.average_precision(scores, labels)
    assert actual.average_precision == pytest.approx(expected, abs=1e-12)
