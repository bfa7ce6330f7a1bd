"""Reference SQL (DuckDB dialect) for the corpus queries, written against views named after the input tables."""

from importlib.resources import files


def get_reference_sql(name: str) -> str:
    """Return the reference SQL for the named function in ``queries``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text()
