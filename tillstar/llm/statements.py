"""Reference SQL (DuckDB dialect) for validating selected queries on small tables with unique ids."""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the SQL statement for the named query."""
    return (files("tillstar.llm") / "sql" / f"{name}.sql").read_text("utf-8")
