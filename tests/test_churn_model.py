"""Tests for churn reports and jobs against a NumPy fit on customers selected and labelled in SQL."""

import logging
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.odd_rows import LAST_DAY, generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    database,
    write_source_tables,
    get_final_plan,
    create_df,
    collect_rows,
    make_sale,
    create_star,
)
from tillstar.jobs.churn import (
    MODEL,
    TRAINED_MODEL,
    TUNED_MODEL,
    score_customers,
    standardize_features,
    load_scaling,
    train_churn_model,
    tune_churn_model,
)
from tillstar.operators.encoding import standardize
from tillstar.operators.logistic import INTERCEPT
from tillstar.plans import churn_model, training_data
from tillstar.plans.features import RECENCY
from tillstar.plans.synthetic import StarSize, generate_star
from tillstar.sources.schemas import CUSTOMER_FEATURES
from tillstar.sources.warehouse import Warehouse
from tillstar.statements import load_statement

FEATURES = list(training_data.MODEL_FEATURES)


def index_by_customer(df) -> pd.DataFrame:
    pandas_df = df if isinstance(df, pd.DataFrame) else df.toArrow().to_pandas()
    return pandas_df.set_index("customer_id").sort_index()


def load_labelled_customers(source: str) -> pd.DataFrame:
    """Load customers with complete features, plus labels, categories and reference probabilities."""
    with database(source) as connection:
        inputs, rank_labels, static_features = (
            index_by_customer(connection.sql(load_statement(name)).df())
            for name in ("model_input", "churn_label_rank", "static_features")
        )
    customers = inputs.join(rank_labels.churn_label).join(static_features)
    return customers.assign(
        best=reference_probabilities(customers[FEATURES], customers.churn_label)
    )


def reference_probabilities(
    inputs: pd.DataFrame, labels: pd.Series, train_mask=slice(None)
) -> np.ndarray:
    scaled = brute_force.standardized(inputs.to_numpy(float), train_mask)
    weights = brute_force.fit_optimal_weights(
        scaled[train_mask], labels.to_numpy()[train_mask]
    )
    return brute_force.predict_probabilities(scaled, weights)


def assert_minimizes_loss(
    weights: dict, customers: pd.DataFrame, features: list[str]
) -> np.ndarray:
    scaled = brute_force.standardized(customers[features].to_numpy(float))
    labels = customers.churn_label.to_numpy()
    fitted_weights = np.array([weights[name] for name in [*features, INTERCEPT]])
    min_loss = brute_force.regularized_log_loss(
        scaled, labels, brute_force.fit_optimal_weights(scaled, labels)
    )
    assert brute_force.regularized_log_loss(
        scaled, labels, fitted_weights
    ) == pytest.approx(min_loss, rel=1e-5)
    return brute_force.compute_logits(scaled, fitted_weights)


def assert_stratified_split(actual: pd.DataFrame, customers: pd.DataFrame) -> None:
    assert actual.churn_label.to_dict() == customers.churn_label.to_dict()
    for _, group in actual.groupby("churn_label"):
        assert (group.split == "test").sum() == round(0.2 * len(group))


@pytest.fixture(scope="module")
def customers(typical) -> pd.DataFrame:
    return load_labelled_customers(typical)


@pytest.fixture(scope="module")
def odd_customers(odd) -> pd.DataFrame:
    return load_labelled_customers(odd)


def test_rank_label_breaks_recency_ties_by_customer_id(spark):
    df = create_df(
        spark, [(key, 0) for key in range(1, 9)], f"customer_id long, {RECENCY} int"
    )
    churned = df.where(training_data.rank_label(df) == 1)
    assert sorted(row.customer_id for row in churned.collect()) == [7, 8]


def test_rejects_label_source_column_as_feature(spark, tiny):
    with pytest.raises(ValueError, match=RECENCY):
        training_data.model_input(spark, tiny, ["total_revenue", RECENCY])


def test_sampling_preserves_feature_values_and_precedes_aggregation(
    spark, typical, customers
):
    sample = training_data.sample_model_input(spark, typical, fraction=0.1)
    assert "xxhash64" in get_final_plan(sample).split("partial_sum")[-1]
    actual = index_by_customer(sample)
    assert len(actual) == pytest.approx(0.1 * len(customers), abs=70)
    assert np.allclose(
        actual, customers.loc[actual.index, actual.columns], rtol=1e-14, atol=0
    )


def test_split_is_stratified_and_logged(spark, odd, odd_customers, caplog):
    with caplog.at_level(logging.INFO, "tillstar"):
        split = training_data.stratified_split(spark, odd)
    assert_stratified_split(index_by_customer(split), odd_customers)
    assert "churn_rate" in caplog.text


def test_stored_scaling_applies_to_unseen_customers(
    spark, typical, odd, target, customers, odd_customers
):
    standardize_features(spark, typical, target)
    scaling = load_scaling(Warehouse(spark, target))
    actual = index_by_customer(
        standardize(training_data.model_input(spark, odd), scaling, "customer_id")
    )
    train_inputs = customers[FEATURES]
    assert np.allclose(
        actual[FEATURES],
        (odd_customers[FEATURES] - train_inputs.mean()) / train_inputs.std(ddof=0),
    )


@pytest.mark.parametrize("delivery", ["typical", "odd"])
def test_coefficients_minimize_loss(spark, request, delivery):
    source = request.getfixturevalue(delivery)
    expected = load_labelled_customers(source)
    *terms, intercept = churn_model.feature_coefficients(spark, source).collect()
    assert_minimizes_loss(
        {row[0]: row[1] for row in [*terms, intercept]}, expected, FEATURES
    )
    assert [row.weight_rank for row in [*terms, intercept]] == list(range(1, 19))
    assert terms == sorted(terms, key=lambda row: -abs(row.coefficient))
    assert (intercept.feature_mean, intercept.feature_scale) == (None, None)
    for row in terms:
        assert row.feature_mean == pytest.approx(expected[row.feature].mean())
        assert row.feature_scale == pytest.approx(expected[row.feature].std(ddof=0))


def test_training_fits_train_split_and_evaluates_both_splits(
    spark, typical, customers, caplog
):
    with caplog.at_level(logging.INFO, "tillstar"):
        actual = index_by_customer(train_churn_model(spark, typical))
    assert_stratified_split(actual, customers)
    is_train = (actual.split == "train").to_numpy()
    expected_probs = reference_probabilities(
        customers[FEATURES], customers.churn_label, is_train
    )
    assert actual.churn_probability.to_numpy() == pytest.approx(
        expected_probs, abs=1e-4
    )
    assert (actual.predicted_label == (expected_probs > 0.5)).all()
    expected_logs = (
        "Class balance",
        "iterations (cap 1000)",
        "roc_auc",
        INTERCEPT,
        "Test predictions",
    )
    assert all(text in caplog.text for text in expected_logs)

    for row in churn_model.churn_model_evaluation(spark, typical).collect():
        in_split = (actual.split == row.split).to_numpy()
        scores = expected_probs[in_split]
        labels = customers.churn_label.to_numpy()[in_split]
        assert (row.customers, row.churn_rate) == (
            in_split.sum(),
            round(labels.mean(), 4),
        )
        assert row.roc_auc == pytest.approx(
            brute_force.roc_auc(scores, labels), abs=1e-4
        )
        expected = brute_force.average_precision(scores, labels)
        assert row.average_precision == pytest.approx(expected, abs=1e-4)
        assert 0 < row.iterations < 1000


def test_sample_is_labelled_and_split_independently(spark, typical):
    actual = index_by_customer(train_churn_model(spark, typical, sample_fraction=0.2))
    sample = index_by_customer(
        training_data.sample_model_input(spark, typical, fraction=0.2)
    )
    is_churned = sample[RECENCY].rank(method="first") > 0.75 * len(sample)
    assert_stratified_split(actual, sample.assign(churn_label=is_churned.astype(int)))


def test_categories_are_one_hot_encoded_and_scaled(spark, odd, odd_customers):
    actual = index_by_customer(churn_model.churn_model_with_categories(spark, odd))
    assert_stratified_split(actual, odd_customers)
    categories = list(churn_model.CATEGORIES)
    assert actual[categories].equals(odd_customers[categories])

    is_train = (actual.split == "train").to_numpy()
    indicators = pd.get_dummies(odd_customers[categories], dummy_na=True)
    inputs = odd_customers[FEATURES].join(indicators.loc[:, indicators[is_train].any()])
    expected_probs = reference_probabilities(
        inputs, odd_customers.churn_label, is_train
    )
    assert actual.churn_probability.to_numpy() == pytest.approx(
        expected_probs, abs=1e-3
    )


def test_recency_leakage_inflates_auc(spark, typical, customers):
    result = churn_model.churn_leakage_check(spark, typical).toArrow().to_pandas()
    variants = {"without_recency": FEATURES, "with_recency": [*FEATURES, RECENCY]}
    for variant, features in variants.items():
        rows = result[result.variant == variant]
        assert len(rows) == len(features) + 1 and set(rows.customers) == {
            len(customers)
        }
        scores = assert_minimizes_loss(
            dict(zip(rows.feature, rows.coefficient)), customers, features
        )
        auc = brute_force.roc_auc(scores, customers.churn_label.to_numpy())
        assert rows.roc_auc.to_numpy() == pytest.approx(auc, abs=1e-6)
        assert (auc > 0.99) == (RECENCY in features)


def test_every_customer_with_sales_is_scored_or_marked_unscored(
    spark, odd, odd_customers
):
    actual = index_by_customer(score_customers(spark, odd))
    with database(odd) as connection:
        assert len(actual) == len(
            connection.sql(load_statement("customer_features")).fetchall()
        )
    scored = actual[actual.is_scored]
    skipped = actual[~actual.is_scored]
    assert scored.index.equals(odd_customers.index) and len(skipped) > 0
    assert np.allclose(scored.churn_probability, odd_customers.best, rtol=0, atol=1e-3)
    assert skipped[["churn_probability", "predicted_label"]].isna().all(axis=None)


def test_scoring_does_not_refit_stored_model(spark, tiny, target):
    original_scores = collect_rows(
        score_customers(spark, tiny, target).where("customer_id % 2 = 0")
    )
    warehouse = Warehouse(spark, target)
    original_model = collect_rows(warehouse.read(MODEL))
    subset_df = warehouse.read(CUSTOMER_FEATURES).where("customer_id % 2 = 0")
    warehouse.write(CUSTOMER_FEATURES, subset_df)
    assert_rows_equal(score_customers(spark, tiny, target), original_scores)
    assert_rows_equal(warehouse.read(MODEL), original_model)


def test_custom_training_does_not_change_default_scores(
    spark, odd, target, odd_customers
):
    trained = index_by_customer(
        train_churn_model(spark, odd, target, quantile=0.5, penalty=1e6)
    )
    assert trained.churn_probability.to_numpy() == pytest.approx(0.5, abs=0.02)
    default_scores = index_by_customer(
        score_customers(spark, odd, target).where("is_scored")
    )
    assert np.allclose(
        default_scores.churn_probability, odd_customers.best, rtol=0, atol=1e-3
    )
    custom_scores = index_by_customer(
        score_customers(spark, odd, target, TRAINED_MODEL).where("is_scored")
    )
    assert custom_scores.churn_probability.equals(trained.churn_probability)


def test_tuning_scores_each_fold_and_stores_best_model(
    spark, odd, target, odd_customers
):
    trials = tune_churn_model(
        spark, odd, target, c_values=[0.01, 10], folds=3
    ).collect()
    fold_ids = odd_customers[RECENCY].rank(method="first").to_numpy() % 3
    inputs = odd_customers[FEATURES].to_numpy(float)
    labels = odd_customers.churn_label.to_numpy()
    for trial in trials:
        held_out = fold_ids == trial.fold
        # Scaling the inputs by sqrt(C) is equivalent to dividing the L2 penalty by C.
        scaled = brute_force.standardized(inputs, ~held_out) * trial.c_value**0.5
        weights = brute_force.fit_optimal_weights(scaled[~held_out], labels[~held_out])
        min_loss = brute_force.regularized_log_loss(
            scaled[~held_out], labels[~held_out], weights
        )
        auc = brute_force.roc_auc(
            brute_force.compute_logits(scaled[held_out], weights), labels[held_out]
        )
        assert (trial.customers, trial.churners) == (
            held_out.sum(),
            labels[held_out].sum(),
        )
        assert trial.train_loss == pytest.approx(min_loss, rel=1e-4)
        assert trial.roc_auc == pytest.approx(auc, abs=0.01)

    best_c = max(trials, key=lambda trial: (trial.mean_roc_auc, -trial.c_value)).c_value
    assert len(trials) == 6 and all(
        trial.is_best == (trial.c_value == best_c) for trial in trials
    )
    warehouse = Warehouse(spark, target)
    assert warehouse.read(TUNED_MODEL).first().c_value == best_c and not warehouse.has(
        MODEL
    )


def test_probability_equal_to_threshold_is_not_flagged(spark):
    cases = [
        (0.0, 1),
        (0.07, 0),
        (0.29, 1),
        (0.57, 0),
        (0.5700001, 1),
        (0.99, 0),
        (1.0, 1),
    ]
    scored = create_df(spark, cases, "probability double, churn_label int")
    expected = []
    for threshold in range(1, 100):
        flagged = sum(probability > threshold / 100 for probability, _ in cases)
        missed = sum(
            label for probability, label in cases if probability <= threshold / 100
        )
        expected.append(
            (threshold, 7, 4, flagged, missed, flagged + 5 * missed, threshold == 28)
        )
    assert collect_rows(churn_model.threshold_costs(scored, 1, 5)) == expected


def test_threshold_costs_match_reference_model(spark, odd, odd_customers):
    rows = churn_model.churn_threshold_by_cost(spark, odd).collect()
    assert len(rows) == 99 and sum(row.is_best for row in rows) == 1
    for row in rows:
        is_flagged = odd_customers.best > row.threshold_pct / 100
        assert row.flagged == pytest.approx(is_flagged.sum(), abs=1)
        missed = odd_customers.churn_label[~is_flagged].sum()
        assert row.missed_churners == pytest.approx(missed, abs=1)


def test_revenue_at_risk_is_weighted_by_churn_probability(spark, typical, customers):
    rows = churn_model.revenue_at_risk_by_tier(spark, typical).collect()
    assert {row.loyalty_tier for row in rows} == set(customers.loyalty_tier)
    for row in rows:
        tier = customers[
            [value == row.loyalty_tier for value in customers.loyalty_tier]
        ]
        assert (row.customers, row.total_revenue) == (
            len(tier),
            round(tier.total_revenue.sum(), 2),
        )
        assert row.expected_churners == pytest.approx(tier.best.sum(), abs=0.02)
        assert row.revenue_at_risk == pytest.approx(
            tier.best @ tier.total_revenue, rel=1e-3
        )


def test_backtest_evaluates_scores_against_post_cutoff_churn(spark, odd, tmp_path):
    tables = generate_edge_case_tables()
    cutoff = LAST_DAY - timedelta(days=61)
    historical_sales = [
        row for row in tables["fact_sales"] if row["transaction_date"] <= cutoff
    ]
    retained_ids = {
        row["customer_id"]
        for row in tables["fact_sales"]
        if row["transaction_date"] > cutoff
    }
    snapshot = load_labelled_customers(
        write_source_tables(tmp_path, tables | {"fact_sales": historical_sales})
    )
    churned = np.array([key not in retained_ids for key in snapshot.index], int)

    def compute_metrics(scores: pd.Series) -> tuple:
        metrics = (brute_force.roc_auc, brute_force.average_precision)
        return (
            len(snapshot),
            int(churned.sum()),
            *(metric(scores.to_numpy(), churned) for metric in metrics),
        )

    expected = [
        ("model", *compute_metrics(snapshot.best)),
        ("recency", *compute_metrics(snapshot[RECENCY])),
    ]
    assert_rows_equal(churn_model.churn_backtest(spark, odd), expected, tolerance=1e-3)


def test_lift_by_decile_for_known_ranking(spark):
    rows = [
        (key, int(key in (0, 1, 2, 19)), 0.9 if key < 3 else 0.1) for key in range(20)
    ]
    scored = create_df(
        spark, reversed(rows), "customer_id long, churn_label int, probability double"
    )
    assert collect_rows(churn_model.lift_by_decile(scored)) == [
        (1, 2, 2, 0.9, 1.0, 5.0, 0.5),
        (2, 2, 1, 0.5, 0.5, 2.5, 0.75),
        *((decile, 2, 0, 0.1, 0.0, 0.0, 0.75) for decile in range(3, 10)),
        (10, 2, 1, 0.1, 0.5, 2.5, 1.0),
    ]


def test_held_out_lift_is_high_in_top_decile_and_low_in_bottom(
    spark, typical, customers
):
    deciles = churn_model.churn_lift_by_decile(spark, typical).collect()
    assert sum(row.customers for row in deciles) == pytest.approx(
        0.2 * len(customers), abs=1
    )
    assert (
        deciles[0].lift > 2
        and deciles[-1].lift < 0.5
        and deciles[-1].churners_caught == 1
    )


def test_training_raises_on_single_class(spark):
    star = create_star(
        spark,
        fact_sales=[make_sale(1)],
        dim_product=[{"product_id": 1, "unit_cost": 2.0}],
    )
    with pytest.raises(ValueError, match="two classes"):
        train_churn_model(spark, star)


def test_model_detects_synthetic_churn_in_held_out_customers(spark):
    star = generate_star(spark, StarSize(sales=100_000, customers=2000))
    evaluation = churn_model.churn_model_evaluation(spark, star)
    assert evaluation.where(F.col("split") == "test").first().roc_auc > 0.85
