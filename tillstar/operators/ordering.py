"""Exact row numbers and running totals for groups that are too large for one task.

A window sends each group, or the whole table if unpartitioned, to a single task. This module splits
rows into consecutive ranges of about equal size. Each range runs its own window and then adds its
group's totals from the preceding ranges as an offset. Sort order is ascending, with nulls first.

The input is scanned several times, so ``materialize`` it first if it is expensive to compute.
"""

import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillstar.session import get_shuffle_partitions

_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 20

# Collected rows round-trip as JSON, because Python datetimes would shift with the time zone.
_LOSSLESS_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def running_totals(
    rows: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``totals``.

    ``order_by`` must be unique within a group. Null keys form their own group. Sums ignore nulls,
    and are null until the first non-null value.
    """
    partitioner = _RangePartitioner(rows, [*by, *order_by])
    ranged_df = partitioner.numbered_rows().withColumns(dict(totals))
    window = Window.partitionBy(*by, "_range").orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    partial_df = ranged_df.withColumns(
        {name: F.sum(name).over(window) for name in totals}
    )
    partial_df = partial_df.withColumn(
        "_carried", _range_offsets(ranged_df, partitioner.count, by, list(totals))
    )

    is_same_group = F.lit(True)
    for name in by:
        is_same_group &= F.col(name).eqNullSafe(F.col("_carried")[name])

    def add_offset(name: str) -> Column:
        offset = F.when(is_same_group, F.col("_carried")[name])
        return F.coalesce(F.col(name) + offset, name, offset).alias(name)

    passthrough_cols = [name for name in rows.columns if name not in totals]
    return partial_df.select(*passthrough_cols, *map(add_offset, totals))


def with_row_number(
    rows: DataFrame, order_by: Sequence[str], output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group."""
    return running_totals(rows, order_by, {output_col: F.lit(1)}, by)


def top_n_predicate(rows: DataFrame, order_by: Sequence[Column], n: int) -> Column:
    """Return a predicate matching exactly the first ``n`` rows. ``order_by`` must be unique."""
    return top_n_per_group_predicate(rows, order_by, F.lit(0), {0: n})


def top_n_per_group_predicate(
    rows: DataFrame,
    order_by: Sequence[Column],
    group: Column,
    limits: Mapping[Any, int],
) -> Column:
    """Return a predicate matching exactly the first ``limits[g]`` rows of each group ``g``.

    Row counts per range locate each group's cutoff row, so only the range containing it is sorted.
    The predicate compares against that row, so applying it needs no shuffle. Intended for a small
    number of groups. A limit must not exceed its group's row count.
    """
    sort_cols = {f"key_{i}": column for i, column in enumerate(order_by)}
    sort_key = F.struct(*(column.alias(name) for name, column in sort_cols.items()))
    keys_df = rows.withColumns({"_group": group, **sort_cols}).select(
        "_group", *sort_cols
    )

    cutoff = _cutoff_positions(_RangePartitioner(keys_df, keys_df.columns), limits)
    row_number = F.row_number().over(Window.partitionBy("_group").orderBy(*sort_cols))
    candidates_df = keys_df.filter(cutoff.isNotNull()).withColumn(
        "_is_last", row_number == cutoff
    )
    cutoffs_df = candidates_df.filter("_is_last").select(
        "_group", _as_json(F.struct(*sort_cols))
    )

    predicate = F.lit(False)
    for value, cutoff_json in cutoffs_df.collect():
        predicate |= group.eqNullSafe(value) & (
            sort_key <= _json_literal(cutoff_json, keys_df.schema[1:])
        )
    return predicate


def top_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank.

    Spark limits each task to ``k`` rows per group before the shuffle, so a hot group sends few
    rows to its window. That optimisation applies only up to a configured threshold; for a larger
    ``k``, each group is salted and ranked per salt first.
    """

    def filter_top_k(df: DataFrame, *partition_cols: str | Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)

    spark = rows.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = filter_top_k(
            rows,
            *by,
            F.pmod(F.xxhash64(*rows.columns), F.lit(get_shuffle_partitions(spark))),
        )
    return filter_top_k(rows, *by)


class _RangePartitioner:
    """Splits rows into consecutive key ranges of about equal size.

    The boundaries are sampled once and embedded in the plan, so a row falls in the same range on
    every scan and retry. ``repartitionByRange`` resamples each time and does not guarantee this.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        target_ranges = _RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
        self._rows, self._key = rows, F.struct(*keys)

        sample_size = _SAMPLES_PER_RANGE * target_ranges
        sample_df = rows.select(*keys).sample(
            min(1.0, sample_size / max(1, rows.count())), seed=0
        )
        # The aggregation shuffles the sample; without it, the sort would scan the table twice.
        counts_df = (
            sample_df.groupBy(*keys).agg(F.count("*").alias("_times")).orderBy(*keys)
        )
        key_counts = counts_df.select(_as_json(self._key), "_times").collect()
        sorted_keys = [key for key, count in key_counts for _ in range(count)]

        self._key_type = sample_df.schema
        self._depth = math.ceil(math.log2(min(target_ranges, max(1, len(sorted_keys)))))
        self.count = 2**self._depth
        self._ends = [
            sorted_keys[len(sorted_keys) * i // self.count]
            for i in range(1, self.count)
        ]

    def numbered_rows(self) -> DataFrame:
        """Return the rows with a ``_range`` ID, using a binary search with one projection per step.

        This is twice as fast as a higher-order function, but never filter or join on the column:
        the optimiser would inline every step into the next. Filter with ``holds`` instead.
        """
        df = self._rows.select("*", self._key.alias("_key"), F.lit(0).alias("_range"))
        key, range_id = F.col("_key"), F.col("_range")
        for step in (2**level for level in reversed(range(self._depth))):
            midpoints = _json_array_literal(
                self._ends[step - 1 :: 2 * step], self._key_type
            )
            df = df.withColumn(
                "_range", range_id * 2 + (key >= midpoints[range_id]).cast("int")
            )
        return df.drop("_key")

    def holds(self, range_id: int) -> Column:
        """Return a predicate matching the rows in the given range."""
        in_range = F.lit(True)
        if range_id > 0:
            in_range &= self._key >= _json_literal(
                self._ends[range_id - 1], self._key_type
            )
        if range_id < self.count - 1:
            in_range &= self._key < _json_literal(self._ends[range_id], self._key_type)
        return in_range


def _cutoff_positions(
    partitioner: _RangePartitioner, limits: Mapping[Any, int]
) -> Column:
    """Return the cutoff row number in the range where a ``_group`` reaches its limit, else null."""
    range_counts = (
        partitioner.numbered_rows().groupBy("_range", "_group").count().collect()
    )
    remaining = dict(limits)
    cutoff = F.lit(None).cast("long")
    for range_id, value, count in sorted(range_counts, key=lambda row: row["_range"]):
        if 0 < remaining.get(value, 0) <= count:
            in_cutoff_range = partitioner.holds(range_id) & F.col("_group").eqNullSafe(
                value
            )
            cutoff = F.when(in_cutoff_range, remaining[value]).otherwise(cutoff)
        remaining[value] = remaining.get(value, 0) - count
    return cutoff


def _range_offsets(
    ranged_df: DataFrame, num_ranges: int, by: Sequence[str], total_cols: Sequence[str]
) -> Column:
    """Return the keys and preceding totals of the group that continues into each row's range.

    Only a range's first group can start in an earlier range, so at most one row per range is
    collected, regardless of the number of groups.
    """
    range_totals_df = ranged_df.groupBy(*by, "_range").agg(
        *(F.sum(name).alias(name) for name in total_cols)
    )
    window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = range_totals_df.select(
        "_range",
        F.row_number().over(window).alias("part"),
        F.struct(
            *by,
            *(F.sum(name).over(preceding_window).alias(name) for name in total_cols),
        ).alias("carried"),
    )
    continued_df = offsets_df.filter(F.col("part") > 1)
    offsets_by_range = dict(
        continued_df.select("_range", _as_json("carried")).collect()
    )
    offsets = [offsets_by_range.get(range_id, "{}") for range_id in range(num_ranges)]
    return _json_array_literal(offsets, offsets_df.schema["carried"].dataType)[
        F.col("_range")
    ]


def _as_json(struct: Column | str) -> Column:
    return F.to_json(struct, _LOSSLESS_JSON)


def _json_literal(json: str, schema: StructType | ArrayType) -> Column:
    return F.from_json(F.lit(json), schema, _LOSSLESS_JSON)


def _json_array_literal(
    json_strings: Sequence[str], element_schema: StructType
) -> Column:
    return _json_literal(f"[{','.join(json_strings)}]", ArrayType(element_schema))
