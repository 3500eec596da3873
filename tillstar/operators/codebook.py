"""Fixed-width aggregates over low-cardinality columns, for very large numbers of groups.

Spark uses code-generated hash aggregation only when every aggregation buffer is fixed-width. A
single set or string value makes it sort all rows and serialise objects instead, which is about
four times slower when grouping by customer. Once a column is dictionary-encoded, a set of values
becomes a bitmap of a few 64-bit words and a single value becomes an integer.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.frames import create_summary_df, union_all
from tillstar.operators.ordering import top_per_group

# A higher cardinality would need over 15 words in every group's aggregation buffer.
MAX_VALUES = 960
_MAX_LINEAR_SEARCH_VALUES = 16
_WORD_BITS = 64


@dataclass(frozen=True)
class Codebook:
    """A dictionary encoding: each column's distinct non-null values, in ascending order.

    This is only an optimisation. For columns not in the codebook, aggregates fall back to the raw
    values and give the same results.
    """

    values: Mapping[str, Sequence] = field(default_factory=dict)

    @classmethod
    def learn(cls, *domain_dfs: DataFrame) -> "Codebook":
        """Build a codebook from DataFrames that contain every possible value, scanning each once.

        Columns with more than ``MAX_VALUES`` distinct values are skipped without affecting others.
        """
        columns = [name for df in domain_dfs for name in df.columns]
        distinct_df = union_all(
            df.groupingSets([[name] for name in df.columns], *df.columns).count()
            for df in domain_dfs
        )
        source_column = F.coalesce(
            *(F.when(F.col(name).isNotNull(), name) for name in columns)
        )
        distinct_df = distinct_df.withColumn("_owner", source_column).dropna(
            subset="_owner"
        )
        rows = top_per_group(
            distinct_df, ["_owner"], columns, MAX_VALUES + 1, "_rank"
        ).collect()
        values = {
            name: sorted({row[name] for row in rows} - {None}) for name in columns
        }
        return cls(
            {
                name: values[name]
                for name in columns
                if 0 < len(values[name]) <= MAX_VALUES
            }
        )

    def encode(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Add the integer codes used by the aggregates, skipping ``columns`` not in the codebook.

        Small dictionaries use a linear search; larger ones use a broadcast join.
        """
        dtypes = dict(df.dtypes)
        code_cols = {}
        for column in (name for name in columns if name in self.values):
            values = self.values[column]
            if len(values) <= _MAX_LINEAR_SEARCH_VALUES:
                position = F.array_position(F.lit(list(values)), F.col(column))
                code_cols[_code_column_name(column)] = position.cast("int") - 1
            else:
                schema = f"{_code_column_name(column)} int, {column} {dtypes[column]}"
                codes_df = create_summary_df(df.sparkSession, enumerate(values), schema)
                df = df.join(F.broadcast(codes_df), column, "left")
        return df.withColumns(code_cols)

    def count_distinct(self, column: str) -> Column:
        """Return the exact count of distinct non-null values in a group of encoded rows.

        A column not in the codebook is counted from its distinct (group, value) pairs, so the
        other aggregates stay fixed-width.
        """
        if column not in self.values:
            return F.count_distinct(column)
        word = f"{_code_column_name(column)} div {_WORD_BITS}"
        bit = f"{_code_column_name(column)} % {_WORD_BITS}"
        bit_counts = (
            f"bit_count(bit_or(if({word} = {word_index}, shiftleft(1L, {bit}), 0L)))"
            for word_index in range(math.ceil(len(self.values[column]) / _WORD_BITS))
        )
        return F.expr(" + ".join(bit_counts)).cast("long")

    def choose(self, column: str, agg_func: Callable[[str], Column]) -> Column:
        """Return the value that ``agg_func`` (e.g. ``max``) selects from a group of encoded rows."""
        if column not in self.values:
            return agg_func(column)
        return F.get(
            F.lit(list(self.values[column])), agg_func(_code_column_name(column))
        )


def packed_sort_key(
    major: Column, minor: Column, bounds: Sequence[int | None] = ()
) -> Column:
    """Pack a 32-bit ``major`` and a 64-bit ``minor`` into a sort key for ``min_by``/``max_by``.

    ``bounds`` holds the min and max of ``major``, then of ``minor``. If it is given and the ranges
    fit in 64 bits, the key is a long. Otherwise it is a decimal: slower, but still fixed-width.
    """
    if bounds and None not in bounds:
        major_min, major_max, low, high = bounds
        if (major_max - major_min + 1) * (high - low + 1) < 2**63:
            return (major.cast("long") - major_min) * (high - low + 1) + (
                minor.cast("long") - low
            )
    return major.cast("decimal(10,0)") * F.lit(Decimal(2**64)) + minor


def _code_column_name(column: str) -> str:
    return f"_{column}_code"
