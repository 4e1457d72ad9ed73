"""Reference SQL for the queries, in DuckDB's dialect, used to verify results on small datasets."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*/*.sql"))


def load_query_sql(name: str) -> str:
    """Return a query's SQL with the shared CTEs prepended. It expects views named after the tables."""
    (path,) = _SQL_DIR.glob(f"*/{name}.sql")
    return with_shared_ctes(path.read_text())


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs (segments, trips, archived trips, rides and others) to a SQL statement."""
    return f"{(_SQL_DIR / 'terms.sql').read_text()}\nSELECT * FROM (\n{sql}\n)"
