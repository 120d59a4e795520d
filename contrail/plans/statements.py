"""Reference SQL for the queries, written in DuckDB's dialect against views of the input tables."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_VIEWS_NAME = "_shared"


def with_shared_views(select_sql: str) -> str:
    """Prepend the shared view definitions, such as `processed`, to a SELECT that uses them."""
    return f"{_read(_SHARED_VIEWS_NAME)}\nSELECT * FROM (\n{select_sql}\n)"


def load_statement(name: str) -> str:
    """Load the named query's SQL statement, including the shared views."""
    return with_shared_views(_read(name))


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    names = (entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())
    return sorted(name for name in names if name != _SHARED_VIEWS_NAME)


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
