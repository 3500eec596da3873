"""Read input tables delivered as ``<table>.parquet`` files or directories under one root.

Spark infers the schema from one file and fills columns missing from other files with nulls, which
would silently drop revenue. To prevent this, every file's schema is validated.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillstar.operators.frames import create_summary_df
from tillstar.session import run_concurrently, get_shuffle_partitions
from tillstar.sources.files import Location
from tillstar.sources.schemas import SCHEMAS, SchemaError, check_schema

_MAX_FILES_CHECKED_INDIVIDUALLY = 8
_BATCH_BYTES_PER_TASK = 256 << 20

# Sentinels that never occur in real data. Streaming reads use them as defaults for missing columns.
_SENTINEL_VALUES = {
    "bigint": "-9223372036854770123L",
    "int": "-2147480123",
    "double": "-1.0123E308D",
    "string": "'(tillstar: this column is missing)'",
    "date": "DATE '9876-05-04'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9876-05-04 03:02:01'",
}


class DeliveryReader:
    """Batch and streaming reader that enforces the declared schemas of delivered tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, str(folder))

    def location(self, table: str) -> Location:
        """Return the table's input location."""
        return self.folder / f"{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether the table exists in the delivery."""
        return self.location(table).exists()

    def read(self, table: str) -> DataFrame:
        """Read a full table, raising ``SchemaError`` if any file has a schema mismatch."""
        df = self.spark.read.schema(SCHEMAS[table]).parquet(self.location(table).path)
        files = df.inputFiles()
        if len(files) > _MAX_FILES_CHECKED_INDIVIDUALLY:
            files = _one_file_per_schema(self.spark, files)
        run_concurrently(
            self.spark, [partial(self._check_file, table, file) for file in files]
        )
        return df

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that ingests new files as they arrive.

        Existing files are validated immediately. A later file fails the stream if a column that the
        stream reads is missing or has a type that cannot be read losslessly. By default, each
        micro-batch is limited to a few hundred megabytes per shuffle partition.
        """
        self.read(table)
        sentinels = {
            field: _SENTINEL_VALUES[field.dataType.simpleString()]
            for field in SCHEMAS[table]
        }
        fields = [
            StructField(
                field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel}
            )
            for field, sentinel in sentinels.items()
        ]
        reader = self.spark.readStream.schema(StructType(fields))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            batch_bytes = _BATCH_BYTES_PER_TASK * get_shuffle_partitions(self.spark)
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # The file source would otherwise ignore late-arriving files with week-old timestamps.
        reader = reader.option("maxFileAge", "36500d")
        location = self.location(table)
        if not location.is_folder():
            # The file source only monitors directories and globs, so match a single file by glob.
            location = self.folder / f"{{{table}.parquet}}"

        validated_columns = []
        for field, sentinel in sentinels.items():
            message = F.concat(
                F.lit(f"{field.name} is missing in "), F.col("_metadata.file_path")
            )
            raise_if_missing = F.when(
                F.col(field.name) == F.expr(sentinel), F.raise_error(message)
            )
            validated_columns.append(
                raise_if_missing.otherwise(F.col(field.name)).alias(field.name)
            )
        return reader.parquet(location.path).select(*validated_columns)

    def _check_file(self, table: str, file: str) -> None:
        location = self.location(table)
        # Set basePath so partition columns encoded in parent directory names are included.
        options = {"basePath": location.path} if location.is_folder() else {}
        try:
            check_schema(
                table, self.spark.read.options(**options).parquet(unquote(file)).schema
            )
        except SchemaError as error:
            raise SchemaError(f"{error} (in {file})") from None


def _one_file_per_schema(spark: SparkSession, files: list[str]) -> list[str]:
    """Read all Parquet footers on the executors and return one file per distinct schema."""

    def read_schema(file: str) -> str:
        try:
            with pq.ParquetFile(file.replace("s3a://", "s3://", 1)) as parquet:
                # Skip the first line, which is just the Python object's repr.
                return str(parquet.schema).partition("\n")[2]
        except (OSError, pa.ArrowException):
            # Arrow supports fewer file systems than Spark, so fall back to validating with Spark.
            return file

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = pa.array(map(read_schema, batch["file"].to_pylist()), pa.string())
            yield batch.append_column("schema", schemas)

    files_df = create_summary_df(spark, zip(files), "file string")
    footers_df = files_df.repartition(min(len(files), get_shuffle_partitions(spark)))
    footers_df = footers_df.mapInArrow(read_footers, "file string, schema string")
    return [
        file for _, file in footers_df.groupBy("schema").agg(F.min("file")).collect()
    ]
