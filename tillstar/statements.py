"""Reference SQL queries for validating report and job results on small datasets.

The queries use the DuckDB dialect and read the source tables by name. They are written for
clarity, with decimals, joins and whole-table windows, and share no logic with the Spark code.
"""

from importlib.resources import files

_PACKAGES = ("plans", "jobs", "streaming")


def statement_names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_sql_files().keys() - {"shared_views"})


def load_statement(name: str) -> str:
    """Load the named query as a complete statement, prefixed with the shared views."""
    shared_views, query = (
        _sql_files()[stem].read_text("utf-8") for stem in ("shared_views", name)
    )
    return f"{shared_views}SELECT * FROM (\n{query})"


def _sql_files() -> dict:
    sql_dirs = (files("tillstar") / package / "sql" for package in _PACKAGES)
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }
