"""Feature scaling and one-hot encoding, fitted on training rows and applicable to any rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.frames import create_summary_df
from tillstar.operators.lookup import lookup


class FeatureScale(NamedTuple):
    """Standardisation parameters for one feature."""

    feature: str
    mean: float
    scale: float

    def column(self) -> Column:
        """Return the standardised feature, aliased to its original name."""
        return ((F.col(self.feature) - self.mean) / self.scale).alias(self.feature)


def as_vector(features: Sequence[str]) -> Column:
    """Assemble numeric columns into a dense MLlib vector."""
    return array_to_vector(F.array(*features).cast("array<double>"))


def fit_scaling(df: DataFrame, features: Sequence[str]) -> list[FeatureScale]:
    """Compute each feature's mean and population standard deviation; constants get scale 1.

    MLlib's scaler uses the sample standard deviation instead. Constant features are detected by
    comparing min and max, because rounding can leave a computed deviation slightly above zero.
    """
    if df.isEmpty():
        return [FeatureScale(feature, 0.0, 1.0) for feature in features]
    summarizer = Summarizer.metrics("count", "min", "max", "mean", "variance")
    (summary,) = df.select(summarizer.summary(as_vector(features))).first()
    count, *vectors = summary
    mins, maxs, means, variances = (vector.toArray() for vector in vectors)
    centres = np.where(mins == maxs, mins, means)
    scales = np.where(mins == maxs, 1.0, np.sqrt(variances * (count - 1) / count))
    return list(map(FeatureScale, features, centres.tolist(), scales.tolist()))


def standardize(
    df: DataFrame, scaling: Sequence[FeatureScale], *passthrough: str
) -> DataFrame:
    """Select the ``passthrough`` columns and the standardised features."""
    return df.select(*passthrough, *(scale.column() for scale in scaling))


@dataclass(frozen=True)
class Indicators:
    """One-hot encoding of a string column, with one level per training value, including null.

    At any cardinality, each row needs only one index, added by a join, and one sparse vector.
    """

    column: str
    levels: tuple[str | None, ...]
    shares: tuple[float, ...]

    @classmethod
    def learn(cls, df: DataFrame, column: str) -> "Indicators":
        """Collect the column's levels and their frequencies; the model has one weight per level."""
        levels, counts = zip(*df.groupBy(column).count().orderBy(column).collect())
        return cls(column, levels, tuple((np.array(counts) / sum(counts)).tolist()))

    @property
    def scales(self) -> np.ndarray:
        """Each indicator's population standard deviation, or 1 if it is constant."""
        shares = np.array(self.shares)
        return np.where(shares == 1, 1.0, np.sqrt(shares * (1 - shares)))

    def assign(
        self, df: DataFrame, name: str, values: Iterable[float], spread_by: str
    ) -> DataFrame:
        """Add each level's value as column ``name`` via ``lookup``; unseen levels get 0."""
        level_values = zip(self.levels, values)
        levels = create_summary_df(
            df.sparkSession, level_values, "text string, value double"
        )
        levels = levels.select(
            _encode_nullable("text").alias("_level"), F.col("value").alias(name)
        )
        keyed_df = df.withColumn("_level", _encode_nullable(self.column))
        return (
            lookup(keyed_df, levels, "_level", spread_by)
            .drop("_level")
            .fillna(0.0, name)
        )

    def with_vector(self, df: DataFrame, name: str, spread_by: str) -> DataFrame:
        """Add the scaled indicators of training rows as a sparse vector.

        They are not centred, since that would make them dense and only shift the intercept.
        """
        indexed_df = self.assign(
            df, "_number", map(float, range(len(self.levels))), spread_by
        )
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(self.levels) + 1}}
        indexed_df = indexed_df.withMetadata("_number", metadata)
        encoder = OneHotEncoder(inputCol="_number", outputCol="_ones").fit(indexed_df)
        scaler = ElementwiseProduct(
            scalingVec=1 / self.scales, inputCol="_ones", outputCol=name
        )
        return scaler.transform(encoder.transform(indexed_df)).drop("_number", "_ones")


def _encode_nullable(column: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), column), F.lit(""))
