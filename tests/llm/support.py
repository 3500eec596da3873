"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df
from tillstar.llm.statements import load_sql

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at wh ing tion ly sh".split(),
    "de": "sch ei ch ung keit ver ge zu tz pf ä ö ü ß lich heit".split(),
    "fr": "eau oi ou é è que eux ment ier elle aux ç tre ai ê vi".split(),
    "es": "ción ll rr ñ os as ue ado mente í ó ja ga bo ez co".split(),
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "_fields _variant _result _fingerprint _class _found _others variant row hash content start end"
    " score kept count given others words node fingerprint path features length a.b"
).split()


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate ``num_words`` synthetic words. Texts with different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts; null, negative and shared ids; duplicate rows."""
    shared_text = generate_text(900, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "x"),
        (9005, "名前 😀 e\u0301\u00a0\u2028 \x00 İß " * 3),
        (9006, generate_text(901, 30_000)),
        (9007, "a" * 9000),
        (9008, "ab " * 700),
        (9009, shared_text),
        (9009, shared_text),
        (9010, generate_text(902, 40)),
        (9010, generate_text(903, 40)),
        (None, generate_text(904, 40)),
        (None, None),
        (-(2**62), generate_text(905, 40)),
        (2**62, f"{generate_text(904, 40)}\n{shared_text}"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with each of ``CONFLICTING_COLUMN_NAMES`` set to 1."""
    docs = create_df(spark, rows, "doc_id long, text string").repartition(partitions)
    return docs.withColumns({name: F.lit(1) for name in CONFLICTING_COLUMN_NAMES})


def assert_other_columns_unchanged(result: DataFrame, *replaced_columns: str) -> None:
    """Assert that the extra columns from ``create_documents_df`` appear once each, unchanged."""
    assert len(set(result.columns)) == len(result.columns)
    other_columns = [
        f"`{name}`" for name in CONFLICTING_COLUMN_NAMES if name not in replaced_columns
    ]
    assert [set(row) for row in result.select(*other_columns).distinct().collect()] == [
        {1}
    ]


def assert_matches_sql(result: DataFrame, query_name: str, source_dir: str) -> None:
    """Assert that the column names and rows match those of the named SQL query run in DuckDB."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(source_dir) / f"{table}.parquet")
            ).create_view(table)
        expected = connection.sql(load_sql(query_name))
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
