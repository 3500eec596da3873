"""Storage-independent access to the sales star schema: one fact table and four dimensions."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.lookup import fits_broadcast, lookup
from tillstar.session import run_concurrently
from tillstar.sources.delivery import DeliveryReader
from tillstar.sources.schemas import (
    DIMENSIONS,
    SALES,
    validate_and_select,
    get_column_names,
)
from tillstar.sources.warehouse import CATALOG_PREFIX, Warehouse, is_warehouse

Transform = Callable[[DataFrame], DataFrame]
Join = Callable[[DataFrame, DataFrame, str], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (identity transform)."""
    return rows


class Star:
    """Star schema tables, loaded lazily by name and validated against their declared schemas.

    ``read`` returns the table with a given name, for example from a dictionary of DataFrames.
    ``has`` returns whether a derived table, such as the enriched sales, is also available.
    """

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        has: Callable[[str], bool] = lambda _table: False,
    ):
        self._read, self.has = read, has
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str | None = None) -> "Star":
        """Use externally managed catalog tables in any format, casting 32-bit keys to long."""
        prefix = f"{database}." if database else ""

        def read_table(name: str) -> DataFrame:
            df = spark.table(prefix + name)
            int_keys = [
                key for key, dtype in df.dtypes if key in DIMENSIONS and dtype == "int"
            ]
            return df.withColumns({key: df[key].cast("long") for key in int_keys})

        return cls(read_table, lambda name: spark.catalog.tableExists(prefix + name))

    def table(self, name: str) -> DataFrame:
        """Return a table's declared columns; a missing or mistyped one raises ``SchemaError``."""
        if name not in self._opened:
            self._opened[name] = validate_and_select(name, self._read(name))
        return self._opened[name]

    def domains(self, *columns: str) -> list[DataFrame]:
        """Select columns from their source fact or dimension tables, one DataFrame per table."""
        self._open(*_group_columns_by_table(columns))
        return [
            self.table(table).select(*cols)
            for table, cols in _group_columns_by_table(columns).items()
        ]

    def dimensions(self, *attributes: str) -> dict[str, DataFrame]:
        """Return the required dimensions by join key, pruned to that key and ``attributes``."""
        columns_by_table = _group_columns_by_table(attributes)
        self._open(*columns_by_table)
        return {
            key: self.table(table).select(key, *columns_by_table[table])
            for key, table in DIMENSIONS.items()
            if table in columns_by_table
        }

    def with_table(self, table: str, rows: DataFrame) -> "Star":
        """Return a ``Star`` with one raw table overridden, e.g. by sales up to an earlier date."""
        return Star(lambda name: rows if name == table else self.table(name))

    def check(self) -> "Star":
        """Validate the fact and all dimensions eagerly, so that a job fails before any write."""
        self._open(SALES, *DIMENSIONS.values())
        return self

    def sales(self, *attributes: str, prepare: Transform = unchanged) -> DataFrame:
        """Return all sales with the given dimension attributes, null for unmatched keys."""
        self._open(SALES, *_group_columns_by_table(attributes))
        return self.describe(self.table(SALES), *attributes, prepare=prepare)

    def describe(
        self,
        sales: DataFrame,
        *attributes: str,
        prepare: Transform = unchanged,
        arrange: Transform = unchanged,
        join_and_arrange: Join | None = None,
    ) -> DataFrame:
        """Enrich ``sales`` with attributes, joining only the required dimensions.

        ``prepare`` may add narrow columns to each dimension before it is joined.
        All shuffles run while the rows are still narrow: first the joins to large dimensions,
        then ``arrange``, whose partitioning the remaining broadcast joins preserve. A stream
        cannot be sampled, so its hot keys are detected from the static sales table.
        If exactly one dimension is large, ``join_and_arrange`` can combine both steps.
        """
        small_dims = self.dimensions(*attributes)
        large_dims = {
            key: small_dims.pop(key)
            for key in list(small_dims)
            if not fits_broadcast(small_dims[key])
        }
        sample_source = self.table(SALES) if large_dims and sales.isStreaming else sales

        enriched = sales
        if join_and_arrange and len(large_dims) == 1:
            key, dimension = large_dims.popitem()
            enriched = join_and_arrange(enriched, prepare(dimension), key)
        else:
            for key, dimension in large_dims.items():
                enriched = lookup(
                    enriched, prepare(dimension), key, "transaction_id", sample_source
                )
            enriched = arrange(enriched)
        for key, dimension in small_dims.items():
            enriched = enriched.join(F.broadcast(prepare(dimension)), key, "left")
        return enriched

    def describe_totals(
        self, totals: DataFrame, key: str, *attributes: str
    ) -> DataFrame:
        """Join one dimension's attributes to rows that are unique on ``key``, and so not skewed."""
        return totals.join(
            self.table(DIMENSIONS[key]).select(key, *attributes), key, "left"
        )

    def _open(self, *names: str) -> None:
        """Load and validate tables concurrently, since file listing is I/O-bound."""
        unloaded = [name for name in dict.fromkeys(names) if name not in self._opened]
        run_concurrently(
            SparkSession.active(), [partial(self.table, name) for name in unloaded]
        )


Source = str | Star


def open_star(spark: SparkSession, source: Source) -> Star:
    """Open the star schema in a delivery directory, a warehouse or ``catalog:<database>``.

    An existing ``Star`` is returned unchanged.
    """
    if isinstance(source, Star):
        return source
    if str(source).startswith(CATALOG_PREFIX):
        return Star.in_catalog(spark, source.removeprefix(CATALOG_PREFIX))
    reader = (Warehouse if is_warehouse(spark, source) else DeliveryReader)(
        spark, source
    )
    return Star(reader.read, reader.has)


def _group_columns_by_table(columns: Iterable[str]) -> dict[str, list[str]]:
    columns_by_table: dict[str, list[str]] = {}
    for column in columns:
        source_tables = [
            table
            for table in (SALES, *DIMENSIONS.values())
            if column in get_column_names(table)
        ]
        if not source_tables:
            raise ValueError(f"no table of the star has the column {column}")
        columns_by_table.setdefault(source_tables[0], []).append(column)
    return columns_by_table
