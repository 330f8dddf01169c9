"""Brute-force reference implementations of some corpus queries in DuckDB SQL."""

from importlib.resources import files


def load_query_sql(name: str) -> str:
    """Load the SQL for the named query. It expects views with the same names as the input tables."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
