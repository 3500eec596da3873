"""Reading documents, telling them apart, and adding results to them."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillstar.llm.arrays import CHUNK_BYTES, iter_chunk_slices

DOC_KEY = ("doc_id", "variant")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """The table ``<name>.parquet`` of a folder."""
    return spark.read.parquet(f"{str(source).rstrip('/')}/{name}.parquet")


def text() -> Column:
    """A document's text; empty where it is null, and with U+FFFD for ill-formed UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def content() -> Column:
    """The bytes of a document's text as they are stored; none where it is null."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def doc_key_columns() -> list[Column]:
    """The ``KEY`` of a document: its id, and a hash that tells apart texts which share an id."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(content()).alias("variant"),
    ]


def in_fold(remainder: int, folds: int) -> Column:
    """Whether the CRC-32 of a document's id, as text, leaves this remainder; false without id."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(remainder)


def column(name: str) -> Column:
    """The column of exactly this name, whatever dots or quotes it has."""
    return F.col("`{}`".format(name.replace("`", "``")))


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """A name for a working column that none of the given columns has."""
    taken = {name.lower() for name in rows.columns}
    name = f"_{stem}"
    while name in taken:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing columns of the same names."""
    slot = unique_column_name(rows, "fields")
    rows = rows.withColumn(slot, struct)
    names = rows.schema[slot].dataType.fieldNames()
    return rows.withColumns({name: F.col(slot)[name] for name in names}).drop(slot)


def join_results(
    docs: DataFrame,
    results: DataFrame,
    derive: Callable[[Column], Column] = lambda result: result.dropFields(*DOC_KEY),
) -> DataFrame:
    """Add to each document the fields of ``derive(result)``, by default those of its result.

    ``results`` has at most one row per ``KEY``, which ``derive`` gets as a struct, or null for a
    document that has none. Only a row repeated many times makes this join skewed, and adaptive
    execution splits that.
    """
    own = unique_column_name(docs, "variant")
    found = unique_column_name(docs, "result")
    doc_id, variant = doc_key_columns()
    same = doc_id.eqNullSafe(F.col(found)["doc_id"]) & (
        F.col(own) == F.col(found)["variant"]
    )
    packed = results.select(F.struct("*").alias(found))
    joined = docs.withColumn(own, variant).join(packed, same, "left")
    return with_struct_fields(joined, derive(F.col(found))).drop(own, found)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Send executors a value of bounded size, together with the code of its class."""

    class WithCode:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(WithCode())


def chunked_arrow_udf(
    compute: Callable[..., dict], fields: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """A column function that hands its arguments to ``compute`` as small Arrow arrays.

    The first argument holds the texts, whose sizes decide the chunks. ``compute`` returns a column
    for each of the ``fields``, and the function returns them as a struct.
    """
    schema = StructType.fromDDL(fields)
    kind = to_arrow_type(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        def results() -> Iterator[pa.Array]:
            yield pa.array([], kind)
            for part in iter_chunk_slices(columns[0], chunk_bytes):
                found = compute(*(column[part] for column in columns))
                arrays = [pa.array(found[field.name], field.type) for field in kind]
                yield pa.StructArray.from_arrays(arrays, fields=list(kind))

        return pa.concat_arrays(list(results()))

    apply.__name__ = getattr(compute, "func", compute).__name__
    return F.arrow_udf(apply, schema)
