"""Deterministic samples and splits. Membership depends on a row's key, never on its position."""

import math
from collections.abc import Mapping
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.draws import bernoulli, random_bits
from tillstar.operators.ordering import top_n_per_group_predicate

TRAIN, TEST = "train", "test"


def sample_rows(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample each row independently with probability ``fraction``."""
    return df.filter(bernoulli(key, f"sample:{seed}", fraction))


def class_sizes(df: DataFrame, label_col: str) -> dict[Any, int]:
    """Return the row count for each class."""
    return dict(df.groupBy(label_col).count().collect())


def holdout_sizes(
    class_counts: Mapping[Any, int], test_fraction: float
) -> dict[Any, int]:
    """Return the test set size for each class, rounded to the nearest row."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"the test fraction must lie between 0 and 1, not {test_fraction}"
        )
    fraction = Fraction(str(test_fraction))
    return {
        label: math.floor(fraction * count + Fraction(1, 2))
        for label, count in class_counts.items()
    }


def stratified_split_column(
    df: DataFrame,
    label_col: str,
    key: str,
    test_fraction: float,
    seed: int,
    class_counts: Mapping[Any, int] | None = None,
) -> Column:
    """Assign a random ``test_fraction`` of each class to ``test`` and the rest to ``train``.

    The split is exact to the nearest row, whereas ``sampleBy`` and ``randomSplit`` meet the fraction
    only on average. The returned column references only ``label_col`` and ``key``, so it can be
    built from those two columns and applied to a wider DataFrame. Pass ``class_counts`` if known,
    to save a scan.
    """
    test_counts = holdout_sizes(
        class_counts or class_sizes(df, label_col), test_fraction
    )
    random_order = [random_bits(key, f"split:{seed}"), F.col(key)]
    is_test = top_n_per_group_predicate(df, random_order, F.col(label_col), test_counts)
    return F.when(is_test, TEST).otherwise(TRAIN)
