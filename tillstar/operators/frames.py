"""Small helpers for assembling and partitioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.session import get_shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like ``union_all``, but add each DataFrame's name as a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def rebalance(df: DataFrame, *partitioning: int | str) -> DataFrame:
    """Repartition, letting AQE (if enabled) coalesce small partitions and split skewed ones."""
    spark = df.sparkSession
    if spark.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", *partitioning)
    return df.repartition(*partitioning or [get_shuffle_partitions(spark)])


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Cap the partition count based on the cluster's parallelism, without a shuffle.

    A single task merges one sketch per partition, so the count should not grow with the table.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism)
    )


def checksum(df: DataFrame) -> str:
    """Return a checksum of all values that is independent of row order."""
    # Spark's hash skips nulls, so null flags are needed to detect a value moving between columns.
    hash_inputs = [
        expr for name in df.columns for expr in (df[name], df[name].isNull())
    ]
    hashes = F.xxhash64(*hash_inputs).cast("decimal(20,0)")
    return "{}:{}".format(*df.agg(F.count("*"), F.sum(hashes)).first())


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from one or more summary rows, using Arrow to avoid a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = [pa.array(column) for column in zip(*rows)]
    return spark.createDataFrame(
        pa.table(columns, names=struct_type.fieldNames()), struct_type
    )
