"""Named tables stored under one root directory.

Tables are ordinary external tables in the session catalog. Each has two storage slots. A write
goes to the inactive slot, and the table metadata and catalog switch to it only on completion.
Readers therefore never see a partial write, a failed write leaves the previous data intact, and
new rows may be derived from those they replace. Date partitions are replaced in the same way, each
alternating between two copies.

The metadata lets a later session re-register the table, and marks its directory as safe for jobs
to write to. A table must have only one writer at a time.
"""

import hashlib
import math
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.operators.frames import rebalance
from tillstar.operators.lookup import grouped_lookup, lookup
from tillstar.session import compression, scoped_settings, get_target_partition_bytes
from tillstar.sources.files import Location
from tillstar.sources.schemas import AMOUNTS, SALE_DATE
from tillstar.sources.scratch import scratch_folder

CATALOG_PREFIX = "catalog:"
FILE_FORMATS = ("parquet", "orc")

_DATABASE = "_database"
_TABLE_METADATA_DIR = "_tables"
_CHECKPOINTS = "_checkpoints"
_VERSION_PROPERTY = "tillstar.version"
# By default a task sorts all its rows by partition before writing. With concurrent writers it keeps
# several files open instead, and sorts only the remaining rows once it reaches this limit.
_MAX_OPEN_FILES = 32
_PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# These columns have too many distinct values per day to benefit from dictionary encoding. With it
# disabled, Parquet v2 uses delta encoding for integers.
_HIGH_CARDINALITY_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_ts",
    *AMOUNTS,
)
_SALES_ENCODING = {
    "parquet.writer.version": "v2",
    **{
        f"parquet.enable.dictionary#{column}": "false"
        for column in _HIGH_CARDINALITY_COLUMNS
    },
}
# An open ORC file holds several buffers per column, by default four times this size.
_ORC_BUFFER_BYTES = 64 << 10
# Each patch can add a file to a date partition, so the partition is compacted after this many.
_MAX_PATCHES = 4
# These bound the dimension rows that a task holds while it joins and writes sales.
_SHUFFLED_BYTES_PER_SALE = 32
_MAX_SALES_PER_TASK = 1 << 21
_MAX_COPIES_PER_SALE = 2


class TableNotReady(RuntimeError):
    """Raised when a table has no committed write yet."""


def is_warehouse(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains ``Warehouse`` table metadata."""
    return (Location(spark, str(path)) / _TABLE_METADATA_DIR).exists()


def gather_dates(rows: DataFrame) -> DataFrame:
    """Cluster rows by date to minimize files per date, while still splitting very large dates."""
    return _sort_within_partitions(rebalance(rows, SALE_DATE), F.col(SALE_DATE))


def gather_sales(sales: DataFrame) -> DataFrame:
    """Cluster sales like ``gather_dates``, also sorting by product within each date."""
    return _sort_within_partitions(
        rebalance(sales, SALE_DATE), _date_product_sort_key()
    )


def join_and_gather_dates(
    sales: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Join a large dimension and cluster by date, shuffling the sales only once if cheaper.

    Dates are grouped to fit a task's open file limit, and the dimension is replicated for each
    group. A dimension that is too large to replicate is joined in a separate shuffle.
    """
    spark = sales.sparkSession
    num_rows, num_dates = sales.agg(F.count("*"), F.count_distinct(SALE_DATE)).first()
    num_groups = math.ceil(num_dates / (_MAX_OPEN_FILES - 1))
    if not 0 < num_groups * dimension.count() <= _MAX_COPIES_PER_SALE * num_rows:
        return gather_sales(lookup(sales, dimension, key, "transaction_id"))
    rows_per_task = min(
        get_target_partition_bytes(spark) / _SHUFFLED_BYTES_PER_SALE,
        _MAX_SALES_PER_TASK,
    )
    epoch_day = F.unix_date(SALE_DATE)
    num_buckets = math.ceil(num_rows / rows_per_task / num_groups)
    joined = grouped_lookup(
        sales, dimension, key, "transaction_id", epoch_day, num_groups, num_buckets
    )
    return _sort_within_partitions(joined, _date_product_sort_key())


class Warehouse:
    """Read and write tables under a directory or the location of ``catalog:<database>``.

    The catalog ``database`` and the ``file_format`` for new tables are persisted once specified.
    They default to a database name derived from the path and to Parquet. Without a target, tables
    are temporary views over scratch storage, so nothing outlives the application.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        database: str | None = None,
        file_format: str | None = None,
    ):
        if file_format and file_format.lower() not in FILE_FORMATS:
            raise ValueError(
                f"the file format must be one of {FILE_FORMATS}, not {file_format!r}"
            )
        if str(target).startswith(CATALOG_PREFIX):
            database = _validate_identifier(target.removeprefix(CATALOG_PREFIX).lower())
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            target = spark.catalog.getDatabase(database).locationUri
        root = (
            Location(spark, str(target))
            if target
            else scratch_folder(spark, "warehouse")
        )
        self.spark, self.root = spark, root.absolute()

        overrides = {"database": database, "file_format": file_format}
        overrides = {
            name: _validate_identifier(value.lower())
            for name, value in overrides.items()
            if value
        }
        settings_file = self.root / _TABLE_METADATA_DIR / "_settings.json"
        settings = settings_file.read_json() | overrides
        if overrides:
            settings_file.write_json(settings)
        default_database = (
            f"tillstar_{hashlib.sha256(self.root.path.encode()).hexdigest()[:12]}"
        )
        self.database = _validate_identifier(settings.get("database", default_database))
        self.file_format = settings.get("file_format", "parquet")
        self._is_scratch = not (target or database)
        self._viewed: dict[str, str] = {}
        if not self._is_scratch:
            # Give the database its own directory, so that dropping it deletes no table data.
            database_location = _quote_path(self.root / _DATABASE)
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {database_location}"
            )

    def catalog_name(self, table: str) -> str:
        """Return the table identifier to use in SQL and ``spark.table``."""
        return ("_" if self._is_scratch else ".").join(
            [self.database, _validate_identifier(table)]
        )

    def location(self, table: str) -> Location:
        """Return the directory containing a table's current data files."""
        return self.root / self._ready_note(table)["folder"]

    def checkpoint(self, job: str) -> Location:
        """Return the checkpoint location for a resumable job that writes to this warehouse."""
        return self.root / _CHECKPOINTS / _validate_identifier(job)

    def has(self, table: str) -> bool:
        """Return whether the table has a committed write."""
        return "version" in self._note(table)

    def label(self, table: str) -> str | None:
        """Return the label recorded by the table's last write, such as the feed it applied."""
        return self._note(table).get("label")

    def dates(self, table: str) -> set[date]:
        """List the partition dates of a ``write_by_date`` table without scanning its data."""
        partition_dirs = (self.location(table) / "copy=0").names()
        active_copies = {
            name.removeprefix(f"{SALE_DATE}="): 0 for name in partition_dirs
        }
        active_copies |= self._ready_note(table)["copies"]
        return {
            date.fromisoformat(day)
            for day, copy in active_copies.items()
            if copy is not None
        }

    def backs(self, table: str, rows: DataFrame) -> bool:
        """Return whether any input file of ``rows`` belongs to the table."""
        input_files = (
            Location(self.spark, unquote(file)).absolute() for file in rows.inputFiles()
        )
        return any(
            file.path.startswith(f"{(self.root / table).path}/") for file in input_files
        )

    def read(self, table: str) -> DataFrame:
        """Read a stored table, preserving the column order it was written with."""
        metadata = self._ready_note(table)
        if "batch" in metadata:
            return self._from_files(metadata)
        self._register(table, metadata)
        df = self.spark.table(self.catalog_name(table))
        columns = _schema_from_metadata(metadata).fieldNames()
        return df if df.columns == columns else df.select(*columns)

    def write(self, table: str, rows: DataFrame, label: str | None = None) -> None:
        """Write an unpartitioned table, overwriting any existing data and schema."""
        metadata = self._begin(table, rows, label=label)
        self._save(rows.write, metadata)
        self._publish(table, metadata)

    def write_by_date(
        self, table: str, rows: DataFrame, gathered: bool = False
    ) -> None:
        """Write a table partitioned by sale date, overwriting all partitions and the schema.

        Set ``gathered`` to skip the shuffle if the rows are already clustered by date, either by
        ``gather_dates`` or because they are read from another date-partitioned table.
        """
        metadata = self._begin(table, rows, copies={})
        rows = (rows if gathered else gather_dates(rows)).withColumn("copy", F.lit(0))
        with scoped_settings(rows.sparkSession, _PARTITIONED_WRITE_SETTINGS):
            self._save(rows.write.partitionBy("copy", SALE_DATE), metadata)
        (self.root / metadata["folder"] / "copy=0").make_folder()
        self._publish(table, metadata)

    def write_bucketed(
        self, table: str, rows: DataFrame, key: str, buckets: int
    ) -> None:
        """Write a table bucketed and sorted by ``key``, so that joins on it need no shuffle."""
        metadata = self._begin(table, rows, bucket_key=key, buckets=buckets)
        # Spark supports bucketing only through the catalog, so create a temporary staging table.
        staging_table = f"{self.catalog_name(table)}_{metadata['version']}"
        location = self.root / metadata["folder"]
        writer = rebalance(rows, buckets, key).write.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(
            staging_table,
            format=metadata["format"],
            mode="overwrite",
            path=location.path,
        )
        if self._is_scratch:
            self.spark.table(staging_table).createOrReplaceTempView(
                self.catalog_name(table)
            )
        self.spark.sql(f"DROP TABLE {staging_table}")
        self._publish(table, metadata)

    def write_clustered(self, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Write a range-clustered table, where each file covers a narrow range of ``keys``.

        End the keys with a unique column, so that a hot key can span several files.
        """
        self.write(table, rows.repartitionByRange(*keys).sortWithinPartitions(*keys))

    def write_parts(
        self,
        rows: DataFrame,
        target_table_col: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        label: str | None = None,
    ) -> None:
        """Overwrite several tables atomically in one pass, routing rows by ``target_table_col``."""
        primary_table, *secondary_tables = columns_by_table
        metadata = self._begin(
            primary_table, rows.select(*columns_by_table[primary_table]), label=label
        )
        with scoped_settings(rows.sparkSession, _PARTITIONED_WRITE_SETTINGS):
            self._save(
                rows.withColumn("part", target_table_col).write.partitionBy("part"),
                metadata,
            )
        for table in columns_by_table:
            (self.root / metadata["folder"] / f"part={table}").make_folder()
        for table in secondary_tables:
            schema = rows.select(*columns_by_table[table]).schema.toNullable()
            self._keep(table, {"beside": primary_table, "schema": schema.jsonValue()})
        self._publish(
            primary_table,
            metadata | {"folder": f"{metadata['folder']}/part={primary_table}"},
        )
        for table in secondary_tables:
            self._register(table, self._note(table))

    def append_by_date(self, table: str, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch already clustered by date; a replayed batch overwrites itself.

        Only ``read`` filters out uncommitted batches, so the table is not in the catalog.
        """
        metadata = self._ready_note(table) if batch_id else self._begin(table, rows)
        writer = rows.withColumn("batch", F.lit(batch_id)).write.partitionBy(
            SALE_DATE, "batch"
        )
        self._save(writer, metadata, whole=not batch_id)
        self._publish(table, metadata | {"batch": batch_id})

    def replace_dates(
        self,
        table: str,
        rows: DataFrame,
        dates: Collection[date],
        label: str | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite date partitions atomically, dropping any that end up empty.

        To patch partitions, pass the unchanged rows scanned directly from the table as ``kept``.
        They are already clustered by date, so they are written with ``rows`` without a shuffle.
        """
        metadata = self._ready_note(table) | {
            "label": label,
            "version": uuid.uuid4().hex,
        }
        rows, patch_counts = rows.to(_schema_from_metadata(metadata)), metadata.get(
            "patches", {}
        )
        kept = (
            rows.limit(0) if kept is None else kept.to(_schema_from_metadata(metadata))
        )
        nonempty_dates = {
            day for (day,) in rows.union(kept).select(SALE_DATE).distinct().collect()
        }
        new_counts = {
            day: (patch_counts.get(str(day), 0) + 1) % (_MAX_PATCHES + 1)
            for day in nonempty_dates
        }
        metadata["patches"] = patch_counts | {
            str(day): count for day, count in new_counts.items()
        }
        needs_compaction = F.col(SALE_DATE).isin(
            [day for day in new_counts if not new_counts[day]]
        )
        rows, kept = rows.union(kept.filter(needs_compaction)), kept.filter(
            ~needs_compaction
        )

        previous_copies = metadata["copies"]
        metadata["copies"] = previous_copies | {
            str(day): (
                1 - (previous_copies.get(str(day)) or 0)
                if day in nonempty_dates
                else None
            )
            for day in nonempty_dates.union(dates)
        }
        rows = kept.union(gather_dates(rows)).withColumn(
            "copy", _current_partition_version(metadata)
        )
        with scoped_settings(rows.sparkSession, _PARTITIONED_WRITE_SETTINGS):
            self._save(rows.write.partitionBy("copy", SALE_DATE), metadata, whole=False)
        self._publish(table, metadata)

    def _begin(self, table: str, rows: DataFrame, **extra_metadata) -> dict:
        """Return metadata for a new table version, targeting the inactive storage slot."""
        current_metadata = self._note(table)
        table_dir = self.root / table
        if not current_metadata:
            if table_dir.exists() or self._listed_version(table) == "":
                raise FileExistsError(
                    f"{table} exists, but is not a table of {self.root.path}"
                )
            self._keep(table, {})
        slot = "b" if current_metadata.get("place") == "a" else "a"
        return extra_metadata | {
            "place": slot,
            "folder": f"{table}/{slot}",
            "format": self.file_format,
            "schema": rows.schema.toNullable().jsonValue(),
            "version": uuid.uuid4().hex,
        }

    def _save(
        self, writer: DataFrameWriter, metadata: dict, whole: bool = True
    ) -> None:
        writer = writer.option(
            "partitionOverwriteMode", "static" if whole else "dynamic"
        )
        writer = writer.option("orc.compress.size", _ORC_BUFFER_BYTES)
        writer = writer.options(**compression(self.spark, metadata["format"]))
        if "copies" in metadata:
            writer = writer.options(**_SALES_ENCODING)
        writer.save(
            (self.root / metadata["folder"]).path, metadata["format"], "overwrite"
        )

    def _publish(self, table: str, metadata: dict) -> None:
        self._keep(table, metadata)
        if "batch" not in metadata and not self._is_scratch:
            self._register(table, metadata)

    def _register(self, table: str, metadata: dict) -> None:
        """Register the table in the catalog, unless this version is already registered."""
        name = self.catalog_name(table)
        version = uuid.UUID(metadata["version"]).hex
        if self._is_scratch:
            if "buckets" not in metadata and self._viewed.get(table) != version:
                self._from_files(metadata).createOrReplaceTempView(name)
                self._viewed[table] = version
            return
        catalog_version = self._listed_version(table)
        if catalog_version == "":
            raise FileExistsError(
                f"{name} exists, but is not a table of {self.root.path}"
            )
        if catalog_version != version:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            for statement in _definition(
                name, metadata, self.root / metadata["folder"]
            ):
                self.spark.sql(statement)
            self.spark.sql(f"ALTER TABLE {name} SET {_version_clause(version)}")

    def _listed_version(self, table: str) -> str | None:
        """Return the catalog version: None if unregistered, empty if not a warehouse table."""
        name = self.catalog_name(table)
        if self._is_scratch or not self.spark.catalog.tableExists(name):
            return None
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
        return dict(properties).get(_VERSION_PROPERTY, "")

    def _from_files(self, metadata: dict) -> DataFrame:
        schema = _schema_from_metadata(metadata)
        is_current = F.lit(True)
        if "copies" in metadata:
            schema = schema.add("copy", "integer")
            is_current = F.col("copy") == _current_partition_version(metadata)
        if "batch" in metadata:
            schema = schema.add("batch", "long")
            is_current = F.col("batch") <= metadata["batch"]
        df = self.spark.read.load(
            (self.root / metadata["folder"]).path, metadata["format"], schema
        )
        return df.filter(is_current).select(
            *_schema_from_metadata(metadata).fieldNames()
        )

    def _ready_note(self, table: str) -> dict:
        metadata = self._note(table)
        if "version" not in metadata:
            raise TableNotReady(f"{table} has not been stored in {self.root.path}")
        return metadata

    def _note(self, table: str) -> dict:
        """Read the latest metadata. Writes alternate between two files, so one is always intact."""
        candidates = (self._note_file(table, index).read_json() for index in (0, 1))
        metadata = max(candidates, key=lambda candidate: candidate.get("turn", -1))
        if "beside" in metadata and "version" in (
            primary := self._note(metadata["beside"])
        ):
            return (
                primary
                | metadata
                | {"folder": f"{metadata['beside']}/{primary['place']}/part={table}"}
            )
        return metadata

    def _keep(self, table: str, metadata: dict) -> None:
        revision = self._note(table).get("turn", -1) + 1
        self._note_file(table, revision).write_json(metadata | {"turn": revision})

    def _note_file(self, table: str, revision: int) -> Location:
        return (
            self.root
            / _TABLE_METADATA_DIR
            / f"{_validate_identifier(table)}.{revision % 2}.json"
        )


def _sort_within_partitions(rows: DataFrame, sort_key: Column) -> DataFrame:
    """Sort within partitions while rows are narrow, so each task writes its files sequentially."""
    # This always-true filter stops the optimizer from eliminating the sort below a later join.
    return rows.sortWithinPartitions(sort_key).filter(F.spark_partition_id() >= 0)


def _date_product_sort_key() -> Column:
    """Return a sort key that groups prices and product attributes for run-length encoding.

    The key is a single long, so that Spark uses radix sort and avoids row comparisons.
    """
    product_bits = F.pmod(F.coalesce("product_id", F.lit(0)), F.lit(2**32))
    return F.unix_date(SALE_DATE).cast("long") * 2**32 + product_bits


def _schema_from_metadata(metadata: dict) -> StructType:
    return StructType.fromJson(metadata["schema"])


def _current_partition_version(metadata: dict) -> Column:
    """Return the active copy of each row's date partition, or null if it has been dropped."""

    def uses_copy(copy_id: int | None) -> Column:
        days = [day for day, copy in metadata["copies"].items() if copy == copy_id]
        return F.col(SALE_DATE).isin(list(map(date.fromisoformat, days)))

    return F.when(~uses_copy(None), uses_copy(1).cast("int"))


def _definition(name: str, metadata: dict, data_dir: Location) -> list[str]:
    """Build the DDL statements that register a table and its partitions in the catalog."""
    layout_clause = ""
    location = data_dir
    alter_clauses = []
    if "buckets" in metadata:
        key = _validate_identifier(metadata["bucket_key"])
        layout_clause = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {metadata['buckets']:d} BUCKETS"
    if "copies" in metadata:
        layout_clause = f"PARTITIONED BY ({SALE_DATE})"
        location = data_dir / "copy=0"
        overrides = {
            date.fromisoformat(day): copy
            for day, copy in metadata["copies"].items()
            if copy != 0
        }
        partition_specs = {
            day: f"PARTITION ({SALE_DATE} = DATE '{day}')" for day in overrides
        }
        relocated_partitions = [
            f"{partition_specs[day]} LOCATION {_quote_path(data_dir / 'copy=1' / f'{SALE_DATE}={day}')}"
            for day in filter(overrides.get, overrides)
        ]
        alter_clauses.append("RECOVER PARTITIONS")
        if overrides:
            alter_clauses.append(
                f"DROP IF EXISTS {', '.join(partition_specs.values())}"
            )
        if relocated_partitions:
            alter_clauses.append(f"ADD {' '.join(relocated_partitions)}")
    return [
        f"CREATE TABLE {name} ({_schema_from_metadata(metadata).toDDL()}) USING {_validate_identifier(metadata['format'])} "
        f"{layout_clause} LOCATION {_quote_path(location)} {_version_clause('incomplete')}",
        *(f"ALTER TABLE {name} {clause}" for clause in alter_clauses),
    ]


def _version_clause(version: str) -> str:
    return f"TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{version}')"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must be made of lower-case letters, digits and underscores"
        )
    return name


def _quote_path(location: Location) -> str:
    return "'" + location.path.replace("\\", "\\\\").replace("'", "\\'") + "'"
