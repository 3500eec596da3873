"""Logistic regression on standardised features, fitted by MLlib and scored as a column expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.encoding import (
    Indicators,
    FeatureScale,
    as_vector,
    fit_scaling,
    standardize,
)
from tillstar.operators.frames import create_summary_df
from tillstar.operators.sampling import class_sizes
from tillstar.reporting import log

INTERCEPT = "(intercept)"
MAX_ITERATIONS = 1000

# MLlib's default of 1e-6 stops early when one outlier dominates the scaling, and at 1e-8 the
# line search runs out of floating-point precision.
_TOLERANCE = 1e-7
# An axis is degenerate if its sum of squares is negligible or its variance is rounding noise.
_NEGLIGIBLE_SPREAD = 1e-4
_ROUNDING_NOISE = 1e-13
_MIN_ROWS_PER_TASK = 25_000


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model: per-feature scaling, and weights on the standardised scale.

    ``categories`` pairs each categorical encoding with the log-odds effect of each of its levels.
    """

    scaling: Sequence[FeatureScale]
    weights: Sequence[float]
    intercept: float
    iterations: int
    categories: Sequence[tuple[Indicators, Sequence[float]]] = ()

    @property
    def features(self) -> list[str]:
        """The names of the numeric feature columns."""
        return [scale.feature for scale in self.scaling]

    def with_effects(self, df: DataFrame, key: str) -> DataFrame:
        """Add the categorical effect columns required by ``logit``; ``key`` must be unique."""
        for category, effects in self.categories:
            df = category.assign(df, f"{category.column}_effect", effects, key)
        return df

    def logit(self) -> Column:
        """Return the log odds of label 1.

        Use this for ranking, since rounding creates false ties between extreme probabilities.
        """
        terms = (
            scale.column() * weight for scale, weight in zip(self.scaling, self.weights)
        )
        effects = (
            F.col(f"{category.column}_effect") for category, _ in self.categories
        )
        return _balanced_sum([F.lit(self.intercept), *terms, *effects])

    def probability(self) -> Column:
        """Return the probability of label 1, or null if any feature is null."""
        return 1 / (1 + F.exp(-self.logit()))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise to a DataFrame: features by descending absolute weight, then the intercept."""
        if self.categories:
            raise ValueError(
                "only a model of numeric features can be stored as a table"
            )
        terms = sorted(
            zip(self.scaling, self.weights), key=lambda term: (-abs(term[1]), term[0])
        )
        rows = [
            (scale.feature, weight, rank, scale.mean, scale.scale, self.iterations)
            for rank, (scale, weight) in enumerate(terms, start=1)
        ]
        rows.append(
            (INTERCEPT, self.intercept, len(rows) + 1, None, None, self.iterations)
        )
        return create_summary_df(
            spark,
            rows,
            "feature string, coefficient double, weight_rank int, feature_mean double, "
            "feature_scale double, iterations int",
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "LogisticModel":
        """Load a model serialised by ``to_frame``."""
        *terms, intercept = sorted(model_df.collect(), key=lambda row: row.weight_rank)
        scaling = [
            FeatureScale(term.feature, term.feature_mean, term.feature_scale)
            for term in terms
        ]
        weights = [term.coefficient for term in terms]
        return cls(scaling, weights, intercept.coefficient, intercept.iterations)


def require_two_classes(class_counts: Mapping[int, int]) -> None:
    """Raise ``ValueError`` unless the class labels are exactly 0 and 1."""
    if set(class_counts) != {0, 1}:
        raise ValueError(
            f"training needs the two classes 0 and 1, but rows per class are {class_counts}"
        )


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: float = 1.0,
    max_iterations: int = MAX_ITERATIONS,
    categories: Sequence[str] = (),
    class_counts: Mapping[int, int] | None = None,
) -> LogisticModel:
    """Fit an L2-regularised logistic regression.

    Minimises the summed log loss plus ``penalty`` times half the sum of squared weights. The
    intercept is not penalised. String columns named in ``categories`` are one-hot encoded and
    standardised. ``df`` must have no null features and is scanned several times; passing
    ``class_counts`` saves one scan.
    """
    class_counts = class_counts or class_sizes(df, label)
    require_two_classes(class_counts)
    n_rows = sum(class_counts.values())
    scaling = fit_scaling(df, features)
    indicators = [Indicators.learn(df, column) for column in categories]

    scaled_df = standardize(df, scaling, label, *categories)
    vectors_df = scaled_df.select(
        label, *categories, as_vector(features).alias("scaled")
    )
    # Every iteration is a Spark job, so nearly empty tasks would only add scheduling overhead.
    vectors_df = vectors_df.coalesce(math.ceil(n_rows / _MIN_ROWS_PER_TASK)).persist()
    try:
        rotated_df, axes = _rotate_features(vectors_df, len(features), n_rows)
        model = LogisticRegression(
            labelCol=label,
            regParam=penalty / n_rows,
            standardization=False,
            maxIter=max_iterations,
            tol=_TOLERANCE,
        ).fit(_with_indicators(rotated_df, indicators) if indicators else rotated_df)
    finally:
        vectors_df.unpersist()

    iterations = model.summary.totalIterations
    log.info(
        "Fitted %d rows in %d iterations (cap %d)", n_rows, iterations, max_iterations
    )
    if iterations >= max_iterations:
        log.warning("The fit reached its iteration cap and may not have converged")
    widths = [len(features), *(len(category.levels) for category in indicators)]
    numeric, *categorical = np.split(model.coefficients.toArray(), np.cumsum(widths))
    effects = [
        (cat, (coefs / cat.scales).tolist())
        for cat, coefs in zip(indicators, categorical)
    ]
    return LogisticModel(
        scaling, (axes @ numeric).tolist(), model.intercept, iterations, effects
    )


def _rotate_features(
    df: DataFrame, n_dims: int, n_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Return ``df`` with PCA-rotated ``features`` for faster convergence, and the rotation matrix.

    A rotation changes neither the loss nor the penalty, so the optimum is unchanged. But totals
    such as revenue, cost and quantity are nearly collinear, and on their principal axes the solver
    needs about a fifth of the passes. MLlib divides each input by its standard deviation, which is
    unstable for near-zero-variance axes, so those are mixed evenly with the lowest-variance
    remaining axis.
    """
    pca = PCA(k=n_dims, inputCol="scaled", outputCol="principal").fit(df)
    axes = pca.pc.toArray().copy()
    variances = pca.explainedVariance.toArray() * n_dims
    n_mixed = min(
        n_dims, 1 + sum(variances <= max(_NEGLIGIBLE_SPREAD / n_rows, _ROUNDING_NOISE))
    )
    # An orthogonal matrix whose first row has equal entries.
    mixing_matrix = np.linalg.qr(np.tril(np.ones((n_mixed, n_mixed))))[0].T
    axes[:, -n_mixed:] @= mixing_matrix

    coords = [f"principal[{axis}]" for axis in range(n_dims)]
    coords[-n_mixed:] = [
        " + ".join(
            f"{value} * {factor:.17e}" for value, factor in zip(coords[-n_mixed:], axis)
        )
        for axis in mixing_matrix.T
    ]
    pca_df = pca.transform(df).withColumn("principal", vector_to_array("principal"))
    features = array_to_vector(F.expr(f"array({', '.join(coords)})"))
    metadata = {"ml_attr": {"num_attrs": n_dims}}
    return (
        pca_df.withColumn("features", features).withMetadata("features", metadata),
        axes,
    )


def _with_indicators(df: DataFrame, indicators: Sequence[Indicators]) -> DataFrame:
    """Append each categorical column's indicators to the ``features`` vector."""
    vector_cols = [f"{category.column}_indicators" for category in indicators]
    df = df.withColumnRenamed("features", "numeric")
    for category, vector_col in zip(indicators, vector_cols):
        df = category.with_vector(df, vector_col, spread_by="principal")
    return VectorAssembler(
        inputCols=["numeric", *vector_cols], outputCol="features"
    ).transform(df)


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum pairwise, since a chain of hundreds of additions overflows the Spark analyser's stack."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
