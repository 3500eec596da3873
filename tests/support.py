"""Test helpers for building small tables and comparing results."""

import math
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, time
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.sources import schemas
from tillstar.sources.star import Star
from tillstar.sources.warehouse import Warehouse
from tillstar.statements import load_statement

SOURCE_TABLES = (
    schemas.SALES,
    *schemas.DIMENSIONS.values(),
    schemas.RETURNS,
    schemas.SALES_FEED,
    schemas.CUSTOMER_FEED,
)


def make_sale(transaction_id: int, day: str = "2024-03-01", **overrides) -> dict:
    """Build a sale row, by default one unit of product 1 at 10.00 for customer 1 in store 1."""
    sale_date = date.fromisoformat(day)
    return {
        "transaction_id": transaction_id,
        "store_id": 1,
        "product_id": 1,
        "customer_id": 1,
        "promotion_id": None,
        "quantity": 1,
        "unit_price": 10.0,
        "transaction_ts": datetime.combine(sale_date, time(12)),
        "transaction_date": sale_date,
    } | overrides


def version(delivery_id: int, changed_hour: int, row: dict) -> dict:
    """Convert a sale to a sales feed row by adding a delivery ID and change timestamp."""
    return row | {
        "delivery_id": delivery_id,
        "changed_ts": datetime(2025, 1, 2, changed_hour),
    }


def create_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Create an Arrow table with the named table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.SCHEMAS[name]))


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_star(spark: SparkSession, **tables: Sequence[dict]) -> Star:
    """Create a star schema from the given rows. Omitted tables are empty."""

    def read_table(name: str) -> DataFrame:
        return spark.createDataFrame(
            create_arrow_table(name, tables.get(name, [])), schemas.SCHEMAS[name]
        )

    return Star(read_table)


def write_source_tables(
    source_dir: Path | str, tables: Mapping[str, Sequence[dict]], files: int = 1
) -> str:
    """Append rows to a source directory as new Parquet files, creating missing tables as empty."""
    for name in SOURCE_TABLES:
        table_dir = Path(source_dir) / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            for part in range(files):
                arrow_table = create_arrow_table(
                    name, tables.get(name, [])[part::files]
                )
                # Write to a hidden file, then rename, so a running stream never reads partial files.
                pq.write_table(arrow_table, table_dir / "_arriving")
                (table_dir / "_arriving").rename(
                    table_dir / f"{uuid.uuid4().hex}.parquet"
                )
    return str(source_dir)


def database(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(source) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(
    found, expected, ordered: bool = False, tolerance: float = 1e-15
) -> None:
    """Assert that DataFrames or iterables of tuples match, comparing floats within ``tolerance``."""
    found, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (found, expected)
    )
    if not ordered:
        found, expected = sorted(found, key=_sort_key), sorted(expected, key=_sort_key)
    assert len(found) == len(expected)
    for actual_row, expected_row in zip(found, expected):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"


def assert_matches_sql(
    df: DataFrame, statement_name: str, source: str, **options
) -> None:
    """Assert that a DataFrame's column names and rows match a SQL statement run in DuckDB."""
    with database(source) as connection:
        expected = connection.sql(load_statement(statement_name))
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall(), **options)


def run_concurrently(
    spark: SparkSession, checks: Mapping[Hashable, Callable[[SparkSession], None]]
) -> dict[Hashable, Future]:
    """Run checks concurrently in separate sessions, as scheduler latency dominates on small data."""

    def run_check(check: Callable[[SparkSession], None]) -> None:
        session = spark.newSession()
        for name, value in modifiable_conf.items():
            session.conf.set(name, value)
        initial_conf = session.conf.getAll
        check(session)
        assert session.conf.getAll == initial_conf

    parent_conf = spark.conf.getAll
    modifiable_conf = {
        name: parent_conf[name] for name in filter(spark.conf.isModifiable, parent_conf)
    }
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {key: pool.submit(run_check, check) for key, check in checks.items()}


def get_selected_parameters(
    request: pytest.FixtureRequest, test: Callable
) -> list[dict]:
    """Return the parameters of each case of ``test`` selected in this pytest run."""
    return [
        item.callspec.params for item in request.session.items if item.function is test
    ]


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run a query and count the rows written by all shuffles that include ``column``."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        count = sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            count += node.metrics().apply("shuffleRecordsWritten").value()
        return count

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return count_in_subtree(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


@contextmanager
def shuffled_for_writes(column: str) -> Iterator[dict[str, int]]:
    """Yield ``count_shuffled_rows`` results for the block's last write to each warehouse table."""
    counts, original_save = {}, Warehouse._save

    def count_and_save(self, writer, metadata, **options):
        counts[metadata["folder"].split("/")[0]] = count_shuffled_rows(
            writer._df, column
        )
        original_save(self, writer, metadata, **options)

    with mock.patch.object(Warehouse, "_save", count_and_save):
        yield counts


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented DataFrame and a function reporting its full scans across actions."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    row_count = df.count()

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count


def list_table_files(spark: SparkSession, target: str, table: str) -> set[Path]:
    """Return the files containing a warehouse table's current rows."""
    files = Warehouse(spark, target).read(table).select(F.input_file_name()).distinct()
    return {Path(unquote(urlparse(file).path)) for (file,) in files.collect()}


def list_data_files(directory: Path | str) -> set[str]:
    """Return the relative paths of all Parquet files under a directory."""
    return {
        str(file.relative_to(directory))
        for file in Path(directory).glob("**/*.parquet")
    }


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopped_in(
    owner: type, method: str, when: Callable[..., bool], after: bool = False
):
    """Inject a crash at the first method call matching ``when`` and expect the block to raise."""
    original = getattr(owner, method)

    def crash_on_match(self, *args, **kwargs):
        if not when(*args, **kwargs):
            return original(self, *args, **kwargs)
        if after:
            original(self, *args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(owner, method, crash_on_match), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def drop_catalog_entries(spark: SparkSession, target: str) -> None:
    """Drop a warehouse's catalog entries but keep its files, to simulate a new session."""
    spark.sql(f"DROP DATABASE {Warehouse(spark, target).database} CASCADE")


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def _sort_key(row: tuple) -> list:
    return [
        (0, 0) if value is None else (1, 0) if value != value else (2, value)
        for value in row
    ]
